-- Financial phrases found in each social post, distress phrases first, in list order.
WITH p AS (SELECT * FROM social_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
k AS (
  SELECT post_id,
    CASE WHEN post_content IS NULL OR trim(post_content) = '' THEN []::VARCHAR[] ELSE
      list_filter(['bankrupt', 'foreclosure', 'eviction', 'repo', 'garnish', 'collections',
                   'default', 'broke', 'cant pay', 'struggling', 'unemployment', 'laid off',
                   'job loss', 'debt', 'promoted', 'raise', 'bonus', 'new job', 'career growth',
                   'investment', 'savings', 'financial freedom', 'retirement'],
                  lambda w: contains(lower(post_content), w)) END AS financial_keywords
  FROM p
)
SELECT post_id, financial_keywords, len(financial_keywords) > 0 AS contains_financial_keywords
FROM k
