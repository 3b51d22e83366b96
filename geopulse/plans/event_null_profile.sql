-- NULL count and percentage of every raw event column.
SELECT 'GLOBALEVENTID' AS column_name, 0::INT AS position, count(*) FILTER (WHERE "GLOBALEVENTID" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "GLOBALEVENTID" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'SQLDATE' AS column_name, 1::INT AS position, count(*) FILTER (WHERE "SQLDATE" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "SQLDATE" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'MonthYear' AS column_name, 2::INT AS position, count(*) FILTER (WHERE "MonthYear" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "MonthYear" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Year' AS column_name, 3::INT AS position, count(*) FILTER (WHERE "Year" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Year" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'FractionDate' AS column_name, 4::INT AS position, count(*) FILTER (WHERE "FractionDate" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "FractionDate" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Code' AS column_name, 5::INT AS position, count(*) FILTER (WHERE "Actor1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Name' AS column_name, 6::INT AS position, count(*) FILTER (WHERE "Actor1Name" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Name" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1CountryCode' AS column_name, 7::INT AS position, count(*) FILTER (WHERE "Actor1CountryCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1CountryCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1KnownGroupCode' AS column_name, 8::INT AS position, count(*) FILTER (WHERE "Actor1KnownGroupCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1KnownGroupCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1EthnicCode' AS column_name, 9::INT AS position, count(*) FILTER (WHERE "Actor1EthnicCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1EthnicCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Religion1Code' AS column_name, 10::INT AS position, count(*) FILTER (WHERE "Actor1Religion1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Religion1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Religion2Code' AS column_name, 11::INT AS position, count(*) FILTER (WHERE "Actor1Religion2Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Religion2Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Type1Code' AS column_name, 12::INT AS position, count(*) FILTER (WHERE "Actor1Type1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Type1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Type2Code' AS column_name, 13::INT AS position, count(*) FILTER (WHERE "Actor1Type2Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Type2Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Type3Code' AS column_name, 14::INT AS position, count(*) FILTER (WHERE "Actor1Type3Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Type3Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Code' AS column_name, 15::INT AS position, count(*) FILTER (WHERE "Actor2Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Name' AS column_name, 16::INT AS position, count(*) FILTER (WHERE "Actor2Name" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Name" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2CountryCode' AS column_name, 17::INT AS position, count(*) FILTER (WHERE "Actor2CountryCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2CountryCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2KnownGroupCode' AS column_name, 18::INT AS position, count(*) FILTER (WHERE "Actor2KnownGroupCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2KnownGroupCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2EthnicCode' AS column_name, 19::INT AS position, count(*) FILTER (WHERE "Actor2EthnicCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2EthnicCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Religion1Code' AS column_name, 20::INT AS position, count(*) FILTER (WHERE "Actor2Religion1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Religion1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Religion2Code' AS column_name, 21::INT AS position, count(*) FILTER (WHERE "Actor2Religion2Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Religion2Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Type1Code' AS column_name, 22::INT AS position, count(*) FILTER (WHERE "Actor2Type1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Type1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Type2Code' AS column_name, 23::INT AS position, count(*) FILTER (WHERE "Actor2Type2Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Type2Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Type3Code' AS column_name, 24::INT AS position, count(*) FILTER (WHERE "Actor2Type3Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Type3Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'IsRootEvent' AS column_name, 25::INT AS position, count(*) FILTER (WHERE "IsRootEvent" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "IsRootEvent" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'EventCode' AS column_name, 26::INT AS position, count(*) FILTER (WHERE "EventCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "EventCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'EventBaseCode' AS column_name, 27::INT AS position, count(*) FILTER (WHERE "EventBaseCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "EventBaseCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'EventRootCode' AS column_name, 28::INT AS position, count(*) FILTER (WHERE "EventRootCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "EventRootCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'QuadClass' AS column_name, 29::INT AS position, count(*) FILTER (WHERE "QuadClass" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "QuadClass" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'GoldsteinScale' AS column_name, 30::INT AS position, count(*) FILTER (WHERE "GoldsteinScale" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "GoldsteinScale" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'NumMentions' AS column_name, 31::INT AS position, count(*) FILTER (WHERE "NumMentions" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "NumMentions" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'NumSources' AS column_name, 32::INT AS position, count(*) FILTER (WHERE "NumSources" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "NumSources" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'NumArticles' AS column_name, 33::INT AS position, count(*) FILTER (WHERE "NumArticles" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "NumArticles" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'AvgTone' AS column_name, 34::INT AS position, count(*) FILTER (WHERE "AvgTone" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "AvgTone" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_Type' AS column_name, 35::INT AS position, count(*) FILTER (WHERE "Actor1Geo_Type" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_Type" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_FullName' AS column_name, 36::INT AS position, count(*) FILTER (WHERE "Actor1Geo_FullName" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_FullName" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_CountryCode' AS column_name, 37::INT AS position, count(*) FILTER (WHERE "Actor1Geo_CountryCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_CountryCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_ADM1Code' AS column_name, 38::INT AS position, count(*) FILTER (WHERE "Actor1Geo_ADM1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_ADM1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_Lat' AS column_name, 39::INT AS position, count(*) FILTER (WHERE "Actor1Geo_Lat" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_Lat" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_Long' AS column_name, 40::INT AS position, count(*) FILTER (WHERE "Actor1Geo_Long" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_Long" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor1Geo_FeatureID' AS column_name, 41::INT AS position, count(*) FILTER (WHERE "Actor1Geo_FeatureID" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor1Geo_FeatureID" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_Type' AS column_name, 42::INT AS position, count(*) FILTER (WHERE "Actor2Geo_Type" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_Type" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_FullName' AS column_name, 43::INT AS position, count(*) FILTER (WHERE "Actor2Geo_FullName" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_FullName" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_CountryCode' AS column_name, 44::INT AS position, count(*) FILTER (WHERE "Actor2Geo_CountryCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_CountryCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_ADM1Code' AS column_name, 45::INT AS position, count(*) FILTER (WHERE "Actor2Geo_ADM1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_ADM1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_Lat' AS column_name, 46::INT AS position, count(*) FILTER (WHERE "Actor2Geo_Lat" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_Lat" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_Long' AS column_name, 47::INT AS position, count(*) FILTER (WHERE "Actor2Geo_Long" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_Long" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'Actor2Geo_FeatureID' AS column_name, 48::INT AS position, count(*) FILTER (WHERE "Actor2Geo_FeatureID" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "Actor2Geo_FeatureID" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_Type' AS column_name, 49::INT AS position, count(*) FILTER (WHERE "ActionGeo_Type" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_Type" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_FullName' AS column_name, 50::INT AS position, count(*) FILTER (WHERE "ActionGeo_FullName" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_FullName" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_CountryCode' AS column_name, 51::INT AS position, count(*) FILTER (WHERE "ActionGeo_CountryCode" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_CountryCode" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_ADM1Code' AS column_name, 52::INT AS position, count(*) FILTER (WHERE "ActionGeo_ADM1Code" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_ADM1Code" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_Lat' AS column_name, 53::INT AS position, count(*) FILTER (WHERE "ActionGeo_Lat" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_Lat" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_Long' AS column_name, 54::INT AS position, count(*) FILTER (WHERE "ActionGeo_Long" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_Long" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'ActionGeo_FeatureID' AS column_name, 55::INT AS position, count(*) FILTER (WHERE "ActionGeo_FeatureID" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "ActionGeo_FeatureID" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'DATEADDED' AS column_name, 56::INT AS position, count(*) FILTER (WHERE "DATEADDED" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "DATEADDED" IS NULL) / count(*) AS pct FROM news_events
UNION ALL SELECT 'SOURCEURL' AS column_name, 57::INT AS position, count(*) FILTER (WHERE "SOURCEURL" IS NULL) AS nulls, 100.0 * count(*) FILTER (WHERE "SOURCEURL" IS NULL) / count(*) AS pct FROM news_events
