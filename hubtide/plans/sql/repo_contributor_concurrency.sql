WITH h AS (SELECT repo.id AS repo_id, date_trunc('hour', created_at)::TIMESTAMP AS hour,
                  count(DISTINCT actor.id) AS actors
           FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY 1, 2),
  r AS (SELECT repo_id, actors, hour, row_number() OVER (PARTITION BY repo_id ORDER BY actors DESC, hour) AS rn,
               count(*) OVER (PARTITION BY repo_id) AS active_hours FROM h)
SELECT repo_id, actors AS peak_actors, hour AS peak_hour, active_hours FROM r WHERE rn = 1
