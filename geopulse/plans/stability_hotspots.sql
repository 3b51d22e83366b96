-- Getis-Ord statistic of one-degree cells by month.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity, THEMES
  FROM news_docs
), allowed AS (
  SELECT country FROM docs
  WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 50
), silver AS (
  SELECT e.*, CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN try_strptime(SQLDATE, '%Y%m%d')::DATE END AS event_date
  FROM news_events e
), clean AS (
  SELECT * FROM silver
  WHERE event_date > DATE '2023-08-13' AND ActionGeo_CountryCode IN (SELECT country FROM allowed)
    AND GoldsteinScale IS NOT NULL AND AvgTone IS NOT NULL AND NumMentions IS NOT NULL
), cells AS (
  SELECT date_trunc('month', event_date)::DATE AS month, floor(ActionGeo_Lat)::INT AS lat,
         (((floor(ActionGeo_Long)::INT + 180) % 360 + 360) % 360 - 180)::INT AS lon,
         count(*) AS events, sum(GoldsteinScale * NumMentions) / nullif(sum(NumMentions), 0) AS x, sum(NumMentions) AS m
  FROM clean WHERE ActionGeo_Type <> 1 AND ActionGeo_Lat BETWEEN -90 AND 90 AND ActionGeo_Long IS NOT NULL
  GROUP BY ALL HAVING m > 0
), stats AS (
  SELECT month, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd FROM cells GROUP BY month
), near AS (
  SELECT a.month, a.lat, a.lon, a.events, a.x, count(*) AS k, sum(b.x) AS t
  FROM cells a JOIN cells b ON a.month = b.month AND abs(a.lat - b.lat) <= 1 AND (abs(a.lon - b.lon) <= 1 OR abs(a.lon - b.lon) = 359)
  GROUP BY ALL
), scored AS (
  SELECT near.*, CASE WHEN n > k AND sd >= 0.000001 THEN (t - k * mean) / (sd * sqrt((n * k - k * k) / (n - 1))) END AS z
  FROM near JOIN stats USING (month)
)
SELECT month, lat AS cell_lat, lon AS cell_lon, events, round(x, 6) AS goldstein, round(z, 6) AS z, z < -1.96 AS hotspot FROM scored
