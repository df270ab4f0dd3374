SELECT as_of, cache_key, record_id, result_json, ts + INTERVAL 60 SECOND AS expires_at
FROM (SELECT *, to_timestamp((epoch_us(ts) + 299999999) // 300000000 * 300) AS as_of FROM responses)
WHERE cache_key <> '' AND ts > as_of - INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY as_of, cache_key ORDER BY ts DESC, record_id DESC) = 1
