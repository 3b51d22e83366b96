-- Rows, non-NULL rows and distinct values of the key event columns.
SELECT 'GLOBALEVENTID' AS column_name, count(*) AS rows, count("GLOBALEVENTID") AS non_null, count(DISTINCT "GLOBALEVENTID") AS distinct_values FROM news_events
UNION ALL SELECT 'SQLDATE' AS column_name, count(*) AS rows, count("SQLDATE") AS non_null, count(DISTINCT "SQLDATE") AS distinct_values FROM news_events
UNION ALL SELECT 'DATEADDED' AS column_name, count(*) AS rows, count("DATEADDED") AS non_null, count(DISTINCT "DATEADDED") AS distinct_values FROM news_events
UNION ALL SELECT 'EventCode' AS column_name, count(*) AS rows, count("EventCode") AS non_null, count(DISTINCT "EventCode") AS distinct_values FROM news_events
UNION ALL SELECT 'EventRootCode' AS column_name, count(*) AS rows, count("EventRootCode") AS non_null, count(DISTINCT "EventRootCode") AS distinct_values FROM news_events
UNION ALL SELECT 'Actor1CountryCode' AS column_name, count(*) AS rows, count("Actor1CountryCode") AS non_null, count(DISTINCT "Actor1CountryCode") AS distinct_values FROM news_events
UNION ALL SELECT 'ActionGeo_CountryCode' AS column_name, count(*) AS rows, count("ActionGeo_CountryCode") AS non_null, count(DISTINCT "ActionGeo_CountryCode") AS distinct_values FROM news_events
