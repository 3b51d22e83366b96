-- Count, mean, sample deviation, extremes and interpolated quartiles of each event measure.
WITH v AS (
  SELECT 'GoldsteinScale' AS measure, GoldsteinScale::DOUBLE AS x FROM news_events
  UNION ALL SELECT 'NumMentions', NumMentions::DOUBLE FROM news_events
  UNION ALL SELECT 'NumSources', NumSources::DOUBLE FROM news_events
  UNION ALL SELECT 'NumArticles', NumArticles::DOUBLE FROM news_events
  UNION ALL SELECT 'AvgTone', AvgTone::DOUBLE FROM news_events
)
SELECT measure, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY measure
