WITH c AS (SELECT date_trunc('hour', created_at)::TIMESTAMP AS hour, count(DISTINCT id) AS events
       FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1),
  h AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00',
                                     TIMESTAMP '2024-03-28 23:00:00', INTERVAL 1 HOUR)) AS hour),
  j AS (SELECT h.hour, coalesce(c.events, 0)::BIGINT AS events FROM h LEFT JOIN c USING (hour))
SELECT hour, events, lag(events) OVER (ORDER BY hour) AS prev_hour, lag(events, 24) OVER (ORDER BY hour) AS prev_day,
       events - lag(events) OVER (ORDER BY hour) AS delta_hour
FROM j
