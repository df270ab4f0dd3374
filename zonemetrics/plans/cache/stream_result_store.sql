SELECT cache_key, record_id, result_json, ts AS stored_at, ts + INTERVAL 60 SECOND AS expires_at,
       count(*) OVER (PARTITION BY cache_key) AS writes
FROM responses WHERE cache_key <> ''
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY ts DESC, record_id DESC) = 1
