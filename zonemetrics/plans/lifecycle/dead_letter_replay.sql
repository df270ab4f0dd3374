WITH messages AS (FROM dead_letter_messages),
letters AS (
    SELECT record_id, ts, body ->> 'key' AS cache_key, try_cast(body ->> 'inicio' AS DOUBLE) AS start_s,
           coalesce(cache_key <> '' AND json_type(body, 'request') = 'OBJECT'
                    AND json_type(body, 'inicio') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS usable
    FROM ${json_objects}
), linked AS (
    SELECT *, CASE WHEN usable THEN first(record_id) OVER item END AS replayed_record_id
    FROM letters WINDOW item AS (PARTITION BY usable, cache_key, start_s ORDER BY ts, record_id)
)
SELECT record_id, cache_key,
       CASE WHEN NOT usable THEN 'unusable' WHEN record_id = replayed_record_id THEN 'replayed'
            ELSE 'duplicate' END AS decision,
       replayed_record_id
FROM linked
