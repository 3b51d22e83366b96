-- Cited events with the number of documents that cite them and the documents' mean tone.
WITH docs AS (
  SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
         TRY_CAST(string_split(TONE, ',')[1] AS DOUBLE) AS tone,
         list_distinct(list_transform(string_split(CAMEOEVENTIDS, ','), lambda x: TRY_CAST(x AS BIGINT))) AS ids
  FROM news_docs
), cited AS (
  SELECT unnest(ids) AS event_id, tone FROM docs WHERE doc_date > DATE '2023-08-01'
), events AS (
  SELECT DISTINCT GLOBALEVENTID AS event_id,
         CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}') THEN try_strptime(SQLDATE, '%Y%m%d')::DATE END AS event_date,
         ActionGeo_CountryCode AS country, GoldsteinScale AS goldstein
  FROM news_events
)
SELECT event_id, any_value(event_date) AS event_date, any_value(country) AS country, any_value(goldstein) AS goldstein,
       count(*) AS docs, avg(tone) AS tone_avg
FROM cited JOIN events USING (event_id) GROUP BY event_id
