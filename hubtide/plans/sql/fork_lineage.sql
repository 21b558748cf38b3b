WITH RECURSIVE f AS (
    SELECT CAST(json_extract_string(payload, '$.forkee.id') AS BIGINT) AS child, repo.id AS parent, created_at
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE type = 'ForkEvent' AND repo.id IS NOT NULL
      AND json_type(payload, '$.forkee.id') IN ('UBIGINT', 'BIGINT')),
  links AS (SELECT child, parent FROM (
              SELECT child, parent, row_number() OVER (PARTITION BY child
                     ORDER BY created_at NULLS LAST, parent) AS rn FROM f) WHERE rn = 1),
  walk(fork, cur, depth) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT w.fork, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.child = w.cur
    WHERE w.depth <= (SELECT count(*) FROM links)),
  ends AS (SELECT fork, cur AS root, depth FROM walk WHERE cur NOT IN (SELECT child FROM links))
SELECT l.child AS fork_id, l.parent AS parent_id, e.root AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM links l LEFT JOIN ends e ON e.fork = l.child
