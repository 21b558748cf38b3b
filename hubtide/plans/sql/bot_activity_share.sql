WITH b AS (SELECT CAST(created_at AS DATE) AS day, id,
                  coalesce(ends_with(lower(regexp_replace(actor.login, '^\s+|\s+$', '', 'g')), '[bot]'), false) AS bot
           FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND created_at IS NOT NULL)
SELECT day, count(DISTINCT id) AS events, count(DISTINCT CASE WHEN bot THEN id END) AS bot_events,
       count(DISTINCT CASE WHEN bot THEN id END) / count(DISTINCT id) AS bot_share
FROM b GROUP BY 1
