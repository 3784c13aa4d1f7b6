-- Banking intent of each user message by keyword, first match.
SELECT conv_id, turn,
  CASE WHEN lower(text) LIKE '%balance%' OR lower(text) LIKE '%account%'
            OR lower(text) LIKE '%how much%' THEN 'balances'
       WHEN lower(text) LIKE '%transaction%' OR lower(text) LIKE '%purchase%'
            OR lower(text) LIKE '%spent%' OR lower(text) LIKE '%history%' THEN 'transactions'
       WHEN lower(text) LIKE '%card%' OR lower(text) LIKE '%credit limit%'
            OR lower(text) LIKE '%payment due%' THEN 'cards'
       WHEN lower(text) LIKE '%loan%' OR lower(text) LIKE '%mortgage%'
            OR lower(text) LIKE '%debt%' THEN 'loans'
       WHEN lower(text) LIKE '%fraud%' OR lower(text) LIKE '%suspicious%'
            OR lower(text) LIKE '%alert%' OR lower(text) LIKE '%security%' THEN 'fraud'
       WHEN lower(text) LIKE '%summary%' OR lower(text) LIKE '%overview%'
            OR lower(text) LIKE '%financial%' OR lower(text) LIKE '%wealth%' THEN 'summary'
       ELSE 'help' END AS intent
FROM conversations WHERE role = 'user'
