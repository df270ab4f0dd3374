WITH messages AS (FROM metric_messages)
SELECT record_id, epoch_s, to_timestamp(floor(epoch_s)) AS event_time, kind, cache_key, retry_count, latency, service
FROM ${decoded_events}
