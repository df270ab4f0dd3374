-- Hits and misses that have a key and a time.
SELECT * FROM ${timed_events} WHERE kind IN ('hit', 'miss') AND cache_key <> ''
