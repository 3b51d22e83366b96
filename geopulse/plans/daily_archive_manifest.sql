-- Previous day's archive name per landing day and feed, and whether it landed.
WITH d AS (SELECT DISTINCT (landed_at AT TIME ZONE 'UTC')::DATE AS run_date FROM feed_archives),
f(feed, suffix) AS (VALUES ('events', '.export.CSV.zip'), ('gkg', '.gkg.csv.zip')),
w AS (SELECT run_date, feed, strftime(run_date - INTERVAL 1 DAY, '%Y%m%d') || suffix AS file_name FROM d, f)
SELECT run_date, feed, file_name, file_name IN (SELECT file_name FROM feed_archives) AS landed FROM w
