WITH m AS (SELECT max(created_at)::TIMESTAMP AS mx FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history),
  a AS (SELECT mx, CAST(epoch(TIMESTAMP '2024-03-02 00:00:00') - epoch(mx) AS BIGINT) AS age FROM m)
SELECT mx AS max_created_at, age AS age_seconds,
       CASE WHEN mx IS NULL THEN 'error' WHEN age > 3600 THEN 'error' WHEN age > 60 THEN 'warn' ELSE 'pass' END AS status
FROM a
