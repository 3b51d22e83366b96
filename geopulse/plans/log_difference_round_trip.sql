-- Log differences of each country's index and the levels rebuilt from them.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity
  FROM news_docs
), allowed AS (
  SELECT country FROM docs
  WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 50
), silver AS (
  SELECT e.*, CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN try_strptime(SQLDATE, '%Y%m%d')::DATE END AS event_date
  FROM news_events e
), idx AS (
  SELECT event_date, ActionGeo_CountryCode AS country,
         CASE WHEN sum(NumMentions) <> 0 THEN sum(GoldsteinScale * NumMentions) / sum(NumMentions) END AS goldstein_wa,
         CASE WHEN sum(NumMentions) <> 0 THEN sum(AvgTone * NumMentions) / sum(NumMentions) END AS tone_wa
  FROM silver
  WHERE event_date > DATE '2023-08-13' AND ActionGeo_CountryCode IN (SELECT country FROM allowed)
    AND GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL AND NumMentions IS NOT NULL
  GROUP BY event_date, ActionGeo_CountryCode
), l AS (
  SELECT country, event_date, goldstein_wa AS x, CASE WHEN goldstein_wa > 0 THEN ln(goldstein_wa) END AS lx FROM idx
), d AS (SELECT *, lx - lag(lx) OVER (PARTITION BY country ORDER BY event_date) AS d FROM l)
SELECT country, event_date, x, lx, d,
       exp(first_value(lx) OVER w + sum(coalesce(d, 0.0)) OVER w) AS level
FROM d WINDOW w AS (PARTITION BY country ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
