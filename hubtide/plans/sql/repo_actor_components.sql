WITH RECURSIVE e AS (
    SELECT DISTINCT actor.id AS actor, repo.id AS repo FROM hub_events
    WHERE actor.id IS NOT NULL AND repo.id IS NOT NULL),
  rr AS (SELECT DISTINCT a.repo AS r1, b.repo AS r2 FROM e a JOIN e b ON a.actor = b.actor),
  reach(src, dst) AS (
    SELECT r1, r2 FROM rr
    UNION
    SELECT reach.src, rr.r2 FROM reach JOIN rr ON rr.r1 = reach.dst),
  repo_comp AS (SELECT src AS repo, min(dst) AS component FROM reach GROUP BY src),
  nodes AS (
    SELECT 'repo' AS node_type, repo AS node_id, component FROM repo_comp
    UNION ALL
    SELECT DISTINCT 'actor', e.actor, c.component FROM e JOIN repo_comp c ON c.repo = e.repo),
  sizes AS (SELECT component, count(*) AS component_size FROM nodes GROUP BY component)
SELECT node_type, node_id, component, component_size FROM nodes JOIN sizes USING (component)
