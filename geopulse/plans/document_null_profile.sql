-- NULL count and percentage of every raw document column.
SELECT 'DATE' AS column_name, count(*) FILTER (WHERE "DATE" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "DATE" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'NUMARTS' AS column_name, count(*) FILTER (WHERE "NUMARTS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "NUMARTS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'COUNTS' AS column_name, count(*) FILTER (WHERE "COUNTS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "COUNTS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'THEMES' AS column_name, count(*) FILTER (WHERE "THEMES" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "THEMES" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'LOCATIONS' AS column_name, count(*) FILTER (WHERE "LOCATIONS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "LOCATIONS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'PERSONS' AS column_name, count(*) FILTER (WHERE "PERSONS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "PERSONS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'ORGANIZATIONS' AS column_name, count(*) FILTER (WHERE "ORGANIZATIONS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ORGANIZATIONS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'TONE' AS column_name, count(*) FILTER (WHERE "TONE" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "TONE" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'CAMEOEVENTIDS' AS column_name, count(*) FILTER (WHERE "CAMEOEVENTIDS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "CAMEOEVENTIDS" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'SOURCES' AS column_name, count(*) FILTER (WHERE "SOURCES" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "SOURCES" IS NULL) / count(*) AS pct FROM news_docs
UNION ALL SELECT 'SOURCEURLS' AS column_name, count(*) FILTER (WHERE "SOURCEURLS" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "SOURCEURLS" IS NULL) / count(*) AS pct FROM news_docs
