SELECT id, (CASE WHEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) >= 1 THEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) ELSE 0 END) AS count_commits FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
