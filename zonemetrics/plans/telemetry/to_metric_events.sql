SELECT epoch_us(ts) / 1e6 AS epoch_s, kind, cache_key, retry_count, latency, 'cache' AS service
FROM ${derived_events}
