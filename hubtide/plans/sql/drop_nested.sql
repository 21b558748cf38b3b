SELECT id, type, public, created_at::TIMESTAMP AS created_at, lake_file FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
