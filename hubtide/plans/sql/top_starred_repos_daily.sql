WITH w AS (SELECT CAST(created_at AS DATE) AS day, repo.id AS repo_id, actor.id AS aid, created_at,
                  repo.name AS name
           FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE type = 'WatchEvent' AND created_at IS NOT NULL
             AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
  s AS (SELECT day, repo_id, count(DISTINCT aid) AS stars FROM w GROUP BY 1, 2),
  n AS (SELECT day, repo_id, name AS repo_name FROM (
          SELECT day, repo_id, name, row_number() OVER (PARTITION BY day, repo_id
                 ORDER BY created_at DESC, name DESC NULLS LAST) AS rn FROM w) WHERE rn = 1),
  r AS (SELECT s.day, s.repo_id, n.repo_name, s.stars,
               CAST(rank() OVER (PARTITION BY s.day ORDER BY s.stars DESC) AS INTEGER) AS rank
        FROM s JOIN n USING (day, repo_id))
SELECT * FROM r WHERE rank <= 10
