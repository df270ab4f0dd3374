SELECT row_number() OVER (ORDER BY max(epoch_s) DESC, cache_key)::INT AS place, cache_key, max(epoch_s) AS last_epoch_s
FROM ${timed_events} WHERE kind IN ('hit', 'response') AND cache_key <> ''
GROUP BY cache_key QUALIFY place <= 5
