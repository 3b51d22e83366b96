-- Code-book descriptions of each event's full, base and root code (string match).
SELECT e.GLOBALEVENTID, e.EventCode, c1.description AS event_desc, c2.description AS base_desc,
       c3.description AS root_desc
FROM news_events e
LEFT JOIN event_codes c1 ON c1.code = e.EventCode
LEFT JOIN event_codes c2 ON c2.code = e.EventBaseCode
LEFT JOIN event_codes c3 ON c3.code = e.EventRootCode
