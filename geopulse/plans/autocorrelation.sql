-- Autocorrelation of each country's index at lags 1..20 with the significance band.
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
), s AS (
  SELECT country, goldstein_wa AS y, row_number() OVER (PARTITION BY country ORDER BY event_date) AS t,
         avg(goldstein_wa) OVER (PARTITION BY country) AS m, count(*) OVER (PARTITION BY country) AS n
  FROM idx WHERE goldstein_wa IS NOT NULL
), lags AS (SELECT unnest(range(1, 21)) AS k), num AS (
  SELECT a.country, lags.k, sum((a.y - a.m) * (b.y - b.m)) AS num
  FROM s a CROSS JOIN lags JOIN s b ON b.country = a.country AND b.t = a.t + lags.k
  GROUP BY a.country, lags.k
), den AS (SELECT country, any_value(n) AS n, sum((y - m) * (y - m)) AS den FROM s GROUP BY country),
grid AS (SELECT den.country, den.n, den.den, lags.k FROM den CROSS JOIN lags WHERE lags.k < den.n)
SELECT grid.country, grid.k::INT AS lag, CASE WHEN den <> 0 THEN coalesce(num, 0) / den END AS acf,
       1.96 / sqrt(n) AS band, abs(CASE WHEN den <> 0 THEN coalesce(num, 0) / den END) > 1.96 / sqrt(n) AS significant
FROM grid LEFT JOIN num ON num.country = grid.country AND num.k = grid.k
