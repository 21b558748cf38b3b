SELECT id, org IS NOT NULL AS org_exists FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
