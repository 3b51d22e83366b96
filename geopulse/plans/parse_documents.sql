-- Typed fields of every raw document row.
SELECT CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END AS doc_date,
       list_filter(string_split(THEMES, ';'), lambda x: x <> '') AS themes,
       string_split(LOCATIONS, '#')[3] AS country,
       TRY_CAST(string_split(TONE, ',')[1] AS DOUBLE) AS tone_avg,
       TRY_CAST(string_split(TONE, ',')[2] AS DOUBLE) AS tone_pos,
       TRY_CAST(string_split(TONE, ',')[3] AS DOUBLE) AS tone_neg,
       TRY_CAST(string_split(TONE, ',')[4] AS DOUBLE) AS polarity,
       list_transform(list_filter(string_split(CAMEOEVENTIDS, ','), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) AS event_ids
FROM news_docs
