WITH h AS (SELECT *, row_number() OVER () AS row FROM activity_history),
  n AS (SELECT repo.id AS repo_id, created_at AS at, min(repo.name) AS name FROM hub_events
        WHERE repo.id IS NOT NULL AND created_at IS NOT NULL AND repo.name LIKE '%/%' GROUP BY 1, 2),
  m AS (SELECT h.row, coalesce(arg_max(n.name, n.at) FILTER (n.at <= h.created_at), arg_min(n.name, n.at)) AS full_name
        FROM h JOIN n ON n.repo_id = h.repo_id WHERE h.created_at IS NOT NULL GROUP BY h.row)
SELECT h.id, timezone('UTC', h.created_at) AS created_at, h.repo_id, h.repo_name, m.full_name, split_part(m.full_name, '/', 1) AS owner
FROM h LEFT JOIN m ON m.row = h.row
