-- Themes whose daily share correlates negatively with later stability.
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
), idx AS (
  SELECT event_date, ActionGeo_CountryCode AS country, sum(GoldsteinScale * NumMentions) / nullif(sum(NumMentions), 0) AS g
  FROM clean GROUP BY ALL
), kept AS (
  SELECT row_number() OVER () AS id, country, doc_date, list_distinct(list_filter(string_split(THEMES, ';'), lambda x: x <> '')) AS themes
  FROM docs WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND THEMES IS NOT NULL AND country IN (SELECT country FROM allowed)
), days AS (
  SELECT country, doc_date, count(*) AS docs FROM kept GROUP BY ALL
), carried AS (
  SELECT country, doc_date, theme, count(*) AS n FROM (SELECT country, doc_date, unnest(themes) AS theme FROM kept) GROUP BY ALL
), pairs AS (
  SELECT d.country, lag, d.doc_date, d.docs, i.g
  FROM days d CROSS JOIN (VALUES (1), (7), (30)) l(lag) JOIN idx i ON i.country = d.country AND i.event_date = d.doc_date + lag
  WHERE i.g IS NOT NULL
), themes AS (
  SELECT DISTINCT country, theme FROM carried
), found AS (
  SELECT p.country, p.lag, t.theme, count(*) AS days, count(c.n) AS present,
         CASE WHEN stddev_pop(coalesce(c.n, 0) / p.docs) > 1e-9 AND stddev_pop(p.g) > 1e-9 THEN round(corr(coalesce(c.n, 0) / p.docs, p.g), 6) END AS r
  FROM pairs p JOIN themes t USING (country)
  LEFT JOIN carried c ON c.country = p.country AND c.doc_date = p.doc_date AND c.theme = t.theme
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, lag ORDER BY r, theme) AS rank
  FROM found WHERE present >= 30 AND r < -1.96 / sqrt(days)
)
SELECT country, lag::INT AS lag, rank::INT AS rank, theme, days, r FROM ranked WHERE rank <= 10
