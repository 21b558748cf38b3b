WITH r AS (
    SELECT type, repo.id AS repo_id, actor.id AS actor_id, timezone('UTC', created_at) AS created_at,
           json_extract_string(payload, '$.action') AS action,
           json_extract(payload, CASE type WHEN 'PullRequestEvent' THEN '$.number'
                                           WHEN 'PullRequestReviewEvent' THEN '$.pull_request.number'
                                           ELSE '$.issue.number' END) AS n
    FROM hub_events
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent', 'PullRequestReviewEvent')),
  f AS (SELECT * EXCLUDE n, CAST(n AS BIGINT) AS number FROM r
        WHERE json_type(n) IN ('UBIGINT', 'BIGINT') AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL),
  o AS (SELECT * FROM f WHERE action = 'opened' AND type IN ('IssuesEvent', 'PullRequestEvent')
        QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, actor_id, type) = 1),
  a AS (SELECT f.repo_id, f.number, f.created_at, f.actor_id
        FROM o JOIN f ON f.repo_id = o.repo_id AND f.number = o.number
        WHERE f.type IN ('IssueCommentEvent', 'PullRequestReviewEvent') AND f.created_at >= o.created_at AND f.actor_id <> o.actor_id
        QUALIFY row_number() OVER (PARTITION BY f.repo_id, f.number ORDER BY f.created_at, f.actor_id) = 1)
SELECT o.repo_id, o.number, CASE o.type WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS kind,
       o.created_at AS opened_at, o.actor_id AS opener_id, a.created_at AS responded_at, a.actor_id AS responder_id,
       CAST(epoch(a.created_at) - epoch(o.created_at) AS BIGINT) AS seconds_to_response
FROM o LEFT JOIN a ON a.repo_id = o.repo_id AND a.number = o.number
