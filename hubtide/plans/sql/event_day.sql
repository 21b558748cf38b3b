SELECT id, strftime(created_at, '%Y-%m-%d') AS day FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
