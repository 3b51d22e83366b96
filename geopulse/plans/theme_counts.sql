-- Occurrences of each theme in documents after the cutoff with THEMES and TONE present.
WITH d AS (
  SELECT THEMES FROM news_docs
  WHERE CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END > DATE '2023-08-01'
    AND THEMES IS NOT NULL AND TONE IS NOT NULL
), p AS (SELECT unnest(list_filter(string_split(THEMES, ';'), lambda x: x <> '')) AS theme FROM d)
SELECT theme, count(*) AS occurrences FROM p GROUP BY theme
