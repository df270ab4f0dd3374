-- The posts that the collector accepts, as events with their defaults.
WITH messages AS (FROM metric_posts)
SELECT record_id,
       if(json_exists(body, 'timestamp'), epoch_s, epoch_us(ts) / 1e6) AS epoch_s,
       if(json_exists(body, 'tipo'), kind, 'unknown') AS kind,
       cache_key,
       if(json_exists(body, 'retry_count'), retry_count, 0) AS retry_count,
       if(json_exists(body, 'latencia'), latency, 0) AS latency,
       if(json_exists(body, 'service'), service, 'cache') AS service
FROM ${decoded_events}
WHERE len(json_keys(body)) > 0
