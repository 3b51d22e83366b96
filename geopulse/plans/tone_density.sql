-- Gaussian kernel density of event tone on a 200-point grid with Scott's bandwidth.
WITH v AS (SELECT AvgTone AS v FROM news_events WHERE AvgTone IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS vmin, max(v) AS vmax FROM v),
p AS (SELECT n, s * pow(n, -0.2) AS h, vmin - 3 * s * pow(n, -0.2) AS lo, vmax + 3 * s * pow(n, -0.2) AS hi
      FROM st WHERE n >= 2 AND s > 0),
g AS (SELECT i::INT AS point, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x, n, h
      FROM p, range(200) t(i))
SELECT point, x, sum(exp(-pow(x - v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h
