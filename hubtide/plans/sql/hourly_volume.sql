SELECT date_trunc('hour', created_at)::TIMESTAMP AS hour, type, count(*) AS rows,
       count(DISTINCT id) AS events
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE created_at IS NOT NULL GROUP BY 1, 2
