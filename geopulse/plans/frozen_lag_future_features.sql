-- Horizon features keeping the last feature row's lags and rolling means.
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
), f AS (
  SELECT country, event_date, goldstein_wa AS y, tone_wa,
         lag(goldstein_wa, 1) OVER w AS y_lag1, lag(goldstein_wa, 7) OVER w AS y_lag7,
         lag(goldstein_wa, 30) OVER w AS y_lag30, lag(tone_wa, 1) OVER w AS tone_lag1,
         CASE WHEN count(goldstein_wa) OVER w7 = 7 THEN avg(goldstein_wa) OVER w7 END AS y_roll7,
         CASE WHEN count(tone_wa) OVER w7 = 7 THEN avg(tone_wa) OVER w7 END AS tone_roll7
  FROM idx
  WINDOW w AS (PARTITION BY country ORDER BY event_date),
         w7 AS (PARTITION BY country ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), feat AS (
  SELECT * FROM f WHERE y IS NOT NULL AND y_lag1 IS NOT NULL AND y_lag7 IS NOT NULL AND y_lag30 IS NOT NULL
    AND tone_lag1 IS NOT NULL AND y_roll7 IS NOT NULL AND tone_roll7 IS NOT NULL
), l AS (
  SELECT country, arg_max(event_date, event_date) AS last, arg_max(y_lag1, event_date) AS y_lag1,
         arg_max(y_lag7, event_date) AS y_lag7, arg_max(y_lag30, event_date) AS y_lag30,
         arg_max(tone_lag1, event_date) AS tone_lag1, arg_max(y_roll7, event_date) AS y_roll7,
         arg_max(tone_roll7, event_date) AS tone_roll7
  FROM feat GROUP BY country
), h AS (SELECT *, unnest(range(1, 31)) AS horizon FROM l), h2 AS (SELECT *, (last + horizon::INT) AS event_date FROM h)
SELECT country, event_date, horizon::INT AS horizon,
       sin(2 * pi() * (day(event_date)) / 31) AS day_sin,
       cos(2 * pi() * (day(event_date)) / 31) AS day_cos,
       sin(2 * pi() * (week(event_date)) / 52) AS week_sin,
       cos(2 * pi() * (week(event_date)) / 52) AS week_cos,
       sin(2 * pi() * (month(event_date)) / 12) AS month_sin,
       cos(2 * pi() * (month(event_date)) / 12) AS month_cos,
       sin(2 * pi() * (year(event_date)) / 10) AS year_sin,
       cos(2 * pi() * (year(event_date)) / 10) AS year_cos,
       sin(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_sin,
       cos(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_cos,
       y_lag1, y_lag7, y_lag30, tone_lag1, y_roll7, tone_roll7
FROM h2
