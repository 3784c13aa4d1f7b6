-- Financial sentiment of each social post by distress and positive phrase counts.
WITH p AS (SELECT * FROM social_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
c AS (
  SELECT post_id, customer_id,
    CASE WHEN post_content IS NULL OR trim(post_content) = '' THEN 0 ELSE
      len(list_filter(['bankrupt', 'foreclosure', 'eviction', 'repo', 'garnish', 'collections',
                       'default', 'broke', 'cant pay', 'struggling', 'unemployment', 'laid off',
                       'job loss', 'debt'], lambda w: contains(lower(post_content), w))) END
      AS distress_count,
    CASE WHEN post_content IS NULL OR trim(post_content) = '' THEN 0 ELSE
      len(list_filter(['promoted', 'raise', 'bonus', 'new job', 'career growth', 'investment',
                       'savings', 'financial freedom', 'retirement'],
                      lambda w: contains(lower(post_content), w))) END AS positive_count
  FROM p
)
SELECT post_id, customer_id, CAST(distress_count AS INTEGER) AS distress_count,
  CAST(positive_count AS INTEGER) AS positive_count,
  CASE WHEN distress_count > positive_count THEN 'NEGATIVE'
       WHEN positive_count > distress_count THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment_label,
  CASE WHEN distress_count > positive_count THEN 0.3
       WHEN positive_count > distress_count THEN 0.7 ELSE 0.5 END AS sentiment_score,
  CASE WHEN distress_count <> positive_count THEN 0.6 ELSE 0.5 END AS confidence_score
FROM c
