SELECT id, dayname(created_at) AS weekday FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
