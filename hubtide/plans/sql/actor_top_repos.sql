WITH p AS (SELECT actor.id AS actor_id, repo.id AS repo_id, count(DISTINCT id) AS events FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE id IS NOT NULL AND actor.id IS NOT NULL AND repo.id IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, CAST(rank() OVER (PARTITION BY actor_id ORDER BY events DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 3
