SELECT dayname(created_at) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       count(DISTINCT id) AS events
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
