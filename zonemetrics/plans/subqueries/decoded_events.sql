-- The metric event in each row of the enclosing statement's table "messages".
SELECT record_id, ts, body,
       CASE WHEN json_type(body, 'timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'timestamp' AS DOUBLE) END AS epoch_s,
       body ->> 'tipo' AS kind,
       body ->> 'clave' AS cache_key,
       CASE WHEN json_type(body, 'retry_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'retry_count' AS INT) END AS retry_count,
       CASE WHEN json_type(body, 'latencia') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'latencia' AS DOUBLE) END AS latency,
       body ->> 'service' AS service
FROM ${json_objects}
