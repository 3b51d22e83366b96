-- Article-weighted mean tone per country and day, over documents of the 50 countries with the most documents.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[1] AS DOUBLE) AS tone,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity, NUMARTS, THEMES
  FROM news_docs
), filtered AS (
  SELECT * FROM docs WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
), top AS (
  SELECT country FROM filtered GROUP BY country ORDER BY count(*) DESC, country LIMIT 50
)
SELECT country, doc_date,
       sum(tone * NUMARTS) / nullif(sum(NUMARTS) FILTER (tone IS NOT NULL), 0) AS tone_index, count(*) AS docs
FROM filtered SEMI JOIN top USING (country) WHERE THEMES IS NOT NULL GROUP BY country, doc_date
