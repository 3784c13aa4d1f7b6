-- One row per branch id of the silver accounts.
WITH s AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT DISTINCT branch_id, 'Branch ' || branch_id AS branch_name,
  CAST(NULL AS VARCHAR) AS branch_type, CAST(NULL AS VARCHAR) AS city,
  CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS region,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_from, CAST(NULL AS TIMESTAMPTZ) AS effective_to,
  true AS is_current
FROM s WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL
