-- Raw document rows removed by each rule of the labelled-documents job, in rule order.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity, THEMES
  FROM news_docs
), allowed AS (
  SELECT country FROM docs
  WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 50
), r AS (
  SELECT CASE WHEN doc_date IS NULL THEN 'malformed_date'
              WHEN doc_date <= DATE '2023-08-01' THEN 'before_cutoff'
              WHEN polarity IS NULL OR polarity >= 50 THEN 'polarity'
              WHEN country IS NULL OR country NOT IN (SELECT country FROM allowed) THEN 'country_not_allowed'
              WHEN THEMES IS NULL THEN 'no_themes'
              ELSE 'kept' END AS reason
  FROM docs
), reasons(reason) AS (
  VALUES ('malformed_date'), ('before_cutoff'), ('polarity'), ('country_not_allowed'), ('no_themes'), ('kept')
)
SELECT reasons.reason, count(r.reason) AS rows FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
