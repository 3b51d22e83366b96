-- Equal-width histograms: Goldstein score in 20 bins, average tone in 40 bins.
WITH vals AS (
  SELECT 'GoldsteinScale' AS measure, GoldsteinScale::DOUBLE AS x FROM news_events WHERE GoldsteinScale IS NOT NULL
  UNION ALL SELECT 'AvgTone', AvgTone::DOUBLE FROM news_events WHERE AvgTone IS NOT NULL
), st AS (
  SELECT measure, min(x) AS lo, max(x) AS hi, CASE measure WHEN 'GoldsteinScale' THEN 20 ELSE 40 END AS nb
  FROM vals GROUP BY measure
), st2 AS (SELECT *, (hi - lo) / nb AS w FROM st),
b AS (
  SELECT v.measure, CASE WHEN w > 0 THEN least(floor((x - lo) / w)::INT + 1, nb) ELSE 1 END AS bin
  FROM vals v JOIN st2 USING (measure)
), c AS (SELECT measure, bin, count(*) AS cnt FROM b GROUP BY measure, bin),
g AS (SELECT measure, lo, w, unnest(range(1, nb + 1)) AS bin FROM st2)
SELECT g.measure, g.bin::INT AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
