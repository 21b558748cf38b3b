WITH f AS (SELECT created_at, CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS sd,
                  CAST(CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS TIMESTAMP) + to_hours(CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER)) AS hs FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events)
SELECT sd AS source_day, count(*) AS rows,
       count(*) FILTER (WHERE created_at::TIMESTAMP < hs) AS late_rows,
       count(*) FILTER (WHERE CAST(created_at AS DATE) <> sd) AS cross_day_rows,
       count(*) FILTER (WHERE created_at IS NULL) AS null_time_rows,
       CAST(max(CASE WHEN created_at::TIMESTAMP < hs
                     THEN epoch(hs) - epoch(created_at::TIMESTAMP) END) AS BIGINT) AS max_lateness_seconds
FROM f GROUP BY 1
