WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
        type NULLS LAST, created_at NULLS LAST, actor NULLS LAST, repo NULLS LAST,
        payload NULLS LAST, public NULLS LAST, org NULLS LAST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND type = 'PushEvent') WHERE rn = 1),
  c AS (SELECT id AS event_id, repo.id AS repo_id,
               json_transform(json_extract(payload, '$.commits'),
                 '[{"sha":"VARCHAR","author":{"email":"VARCHAR","name":"VARCHAR"},"message":"VARCHAR","distinct":"BOOLEAN"}]') AS cs
        FROM p WHERE json_type(payload, '$.commits') = 'ARRAY'),
  u AS (SELECT event_id, repo_id, unnest(generate_series(0, len(cs) - 1)) AS position, unnest(cs) AS c FROM c),
  pc AS (SELECT event_id, repo_id, CAST(position AS INTEGER) AS position, c.sha AS sha, c.author.email AS author_email,
                c.author.name AS author_name, c.message AS message, c."distinct" AS "distinct" FROM u),
  e AS (SELECT *, lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) AS em,
               lower(regexp_replace(regexp_extract(author_email, '@([^@]*)$', 1), '^\s+|\s+$', '', 'g')) AS domain
        FROM pc WHERE author_email LIKE '%@%')
SELECT domain, count(*) AS commits, count(DISTINCT em) AS authors, count(DISTINCT repo_id) AS repos
FROM e GROUP BY 1
