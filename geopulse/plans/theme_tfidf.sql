-- TF-IDF of the lower-cased word runs of each kept document's THEMES over the top 5000 terms.
WITH d AS (
  SELECT THEMES FROM news_docs
  WHERE CASE WHEN regexp_full_match("DATE", '[0-9]{8}') THEN try_strptime("DATE", '%Y%m%d')::DATE END > DATE '2023-08-01'
    AND THEMES IS NOT NULL AND TONE IS NOT NULL
), docs AS (SELECT row_number() OVER () AS id, THEMES FROM d),
pairs AS (SELECT id, lower(unnest(regexp_extract_all(THEMES, '[A-Za-z0-9_]{2,}'))) AS term FROM docs),
counts AS (SELECT id, term, count(*) AS cnt FROM pairs GROUP BY id, term),
totals AS (SELECT term, sum(cnt) AS total, count(*) AS df FROM counts GROUP BY term),
vocab AS (SELECT term, df FROM totals ORDER BY total DESC, term ASC LIMIT 5000),
n AS (SELECT count(*) AS n FROM docs),
w AS (SELECT c.id, c.term, c.cnt * (ln((1 + n.n) / (1 + v.df)) + 1) AS w FROM counts c JOIN vocab v USING (term), n)
SELECT docs.THEMES AS themes, w.term, w.w / sqrt(sum(w.w * w.w) OVER (PARTITION BY w.id)) AS weight
FROM w JOIN docs USING (id)
