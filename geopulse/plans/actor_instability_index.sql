-- Article-weighted Goldstein score and tone per actor country and event day.
WITH e AS (
  SELECT CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN try_strptime(SQLDATE, '%Y%m%d')::DATE END AS event_date,
         Actor1CountryCode AS actor_country, GoldsteinScale, AvgTone, NumArticles
  FROM news_events
)
SELECT event_date, actor_country,
       CASE WHEN sum(NumArticles) <> 0 THEN sum(GoldsteinScale * NumArticles) / sum(NumArticles) END AS goldstein_wa,
       CASE WHEN sum(NumArticles) <> 0 THEN sum(AvgTone * NumArticles) / sum(NumArticles) END AS tone_wa,
       sum(NumArticles) AS articles
FROM e
WHERE event_date IS NOT NULL AND actor_country IS NOT NULL AND GoldsteinScale IS NOT NULL
  AND AvgTone IS NOT NULL AND NumArticles IS NOT NULL
GROUP BY event_date, actor_country
