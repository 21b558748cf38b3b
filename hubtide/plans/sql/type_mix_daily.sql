WITH b AS (SELECT CAST(created_at AS DATE) AS day, type, id FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE id IS NOT NULL AND created_at IS NOT NULL),
  t AS (SELECT day, type, count(DISTINCT id) AS events FROM b GROUP BY 1, 2),
  d AS (SELECT day, count(DISTINCT id) AS n FROM b GROUP BY 1)
SELECT t.day, t.type, t.events, t.events / d.n AS share FROM t JOIN d USING (day)
