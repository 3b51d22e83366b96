-- One 0/1 flag per top-1000 theme for each document kept for theme statistics.
WITH d AS (
  SELECT try_strptime("DATE", '%Y%m%d')::DATE AS doc_date, THEMES, TONE FROM news_docs
  WHERE CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END > DATE '2023-08-01'
    AND THEMES IS NOT NULL AND TONE IS NOT NULL
), p AS (SELECT unnest(list_filter(string_split(THEMES, ';'), lambda x: x <> '')) AS theme FROM d),
vocab AS (
  SELECT list(theme ORDER BY occurrences DESC, theme ASC) AS v
  FROM (SELECT theme, count(*) AS occurrences FROM p GROUP BY theme ORDER BY occurrences DESC, theme ASC LIMIT 1000)
)
SELECT doc_date, THEMES AS themes, TONE AS tone,
       list_transform(v, lambda t: CASE WHEN list_contains(list_filter(string_split(THEMES, ';'), lambda x: x <> ''), t) THEN 1 ELSE 0 END) AS flags
FROM d, vocab
