-- Calendar fields and cyclical encodings of every index day.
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
), d AS (SELECT DISTINCT event_date FROM idx)
SELECT event_date, day(event_date)::INT AS day, week(event_date)::INT AS week, month(event_date)::INT AS month,
       year(event_date)::INT AS year, (isodow(event_date) - 1)::INT AS weekday_mon0, (dayofweek(event_date) + 1)::INT AS weekday_sun1,
       sin(2 * pi() * (day(event_date)) / 31) AS day_sin,
       cos(2 * pi() * (day(event_date)) / 31) AS day_cos,
       sin(2 * pi() * (week(event_date)) / 52) AS week_sin,
       cos(2 * pi() * (week(event_date)) / 52) AS week_cos,
       sin(2 * pi() * (month(event_date)) / 12) AS month_sin,
       cos(2 * pi() * (month(event_date)) / 12) AS month_cos,
       sin(2 * pi() * (year(event_date)) / 10) AS year_sin,
       cos(2 * pi() * (year(event_date)) / 10) AS year_cos,
       sin(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_sin,
       cos(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_cos
FROM d
