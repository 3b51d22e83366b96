-- The 20 most frequent event codes with descriptions.
SELECT row_number() OVER (ORDER BY t.events DESC, t.event_code ASC)::INT AS rank, t.event_code, t.events, c.description
FROM (SELECT EventCode AS event_code, count(*) AS events FROM news_events WHERE EventCode IS NOT NULL
      GROUP BY EventCode ORDER BY events DESC, event_code ASC LIMIT 20) t
LEFT JOIN event_codes c ON c.code = t.event_code
