-- Frequency, share and description of each event root code.
SELECT r.root_code, r.events, 100.0 * r.events / (SELECT count(*) FROM news_events) AS share, c.description
FROM (SELECT EventRootCode AS root_code, count(*) AS events FROM news_events GROUP BY EventRootCode) r
LEFT JOIN event_codes c ON c.code = r.root_code
