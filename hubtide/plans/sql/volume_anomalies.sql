WITH c AS (SELECT date_trunc('hour', created_at)::TIMESTAMP AS hour, count(DISTINCT id) AS events
       FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1),
  h AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00',
                                     TIMESTAMP '2024-03-28 23:00:00', INTERVAL 1 HOUR)) AS hour),
  j AS (SELECT h.hour, coalesce(c.events, 0)::BIGINT AS events FROM h LEFT JOIN c USING (hour)),
  k AS (SELECT hour, events, row_number() OVER (ORDER BY hour) AS n,
               avg(events) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24h,
               stddev_pop(events) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS std_24h FROM j)
SELECT hour, events, mean_24h, std_24h, (events - mean_24h) / std_24h AS z FROM k
WHERE n > 24 AND std_24h > 0 AND abs((events - mean_24h) / std_24h) > 3
