SELECT first(record_id ORDER BY started_at, record_id) AS record_id, cache_key, min(started_at) AS started_at,
       answered_at, count(*) AS waiting
FROM ${answered_sends} GROUP BY cache_key, answered_at
