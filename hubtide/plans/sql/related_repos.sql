WITH s AS (SELECT DISTINCT repo.id AS repo_id, actor.id AS actor_id FROM hub_events
           WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
  n AS (SELECT repo_id, count(*) AS stars FROM s GROUP BY 1),
  p AS (SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_stars
        FROM s a JOIN s b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY 1, 2),
  q AS (SELECT p.*, p.shared_stars / (x.stars + y.stars - p.shared_stars) AS similarity
        FROM p JOIN n x ON x.repo_id = p.repo_id JOIN n y ON y.repo_id = p.related_repo_id)
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared_stars DESC, related_repo_id) AS INTEGER) AS rank,
       related_repo_id, shared_stars, similarity
FROM q QUALIFY rank <= 10
