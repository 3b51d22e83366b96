-- The 50 countries with the fewest filtered documents.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity
  FROM news_docs
)
SELECT country, count(*) AS doc_count FROM docs
WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
GROUP BY country ORDER BY doc_count ASC, country ASC LIMIT 50
