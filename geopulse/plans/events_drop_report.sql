-- Rows removed by each silver/gold rule, in rule order, with re-sent copies among them.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         string_split(LOCATIONS, '#')[3] AS country,
         TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity
  FROM news_docs
), allowed AS (
  SELECT country FROM docs
  WHERE doc_date > DATE '2023-08-01' AND polarity < 50 AND country IS NOT NULL
  GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 50
), e AS (
  SELECT GLOBALEVENTID,
         CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN try_strptime(SQLDATE, '%Y%m%d')::DATE END AS event_date,
         ActionGeo_CountryCode, GoldsteinScale, AvgTone, NumMentions,
         row_number() OVER (PARTITION BY GLOBALEVENTID) AS occurrence
  FROM news_events
), r AS (
  SELECT occurrence,
         CASE WHEN event_date IS NULL THEN 'malformed_date'
              WHEN ActionGeo_CountryCode IS NULL OR ActionGeo_CountryCode NOT IN (SELECT country FROM allowed) THEN 'country_not_allowed'
              WHEN event_date <= DATE '2023-08-13' THEN 'before_cutoff'
              WHEN GoldsteinScale IS NULL OR AvgTone IS NULL OR NumMentions IS NULL THEN 'incomplete'
              ELSE 'kept' END AS reason
  FROM e
), reasons(reason) AS (
  VALUES ('malformed_date'), ('country_not_allowed'), ('before_cutoff'), ('incomplete'), ('kept')
)
SELECT reasons.reason, count(r.reason) AS rows, count(r.reason) FILTER (WHERE r.occurrence > 1) AS resent_copies
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
