WITH messages AS (FROM metric_messages),
windowed AS (
    SELECT *, ts < TIMESTAMPTZ '2025-03-11 00:00:00+00' AS before_stop,
           floor(epoch_s / 30) * 30 - unnest([0, 30]) AS start_s
    FROM ${decoded_events} WHERE epoch_s IS NOT NULL
)
SELECT to_timestamp(start_s) AS window_start, count(*) AS throughput, count(*) FILTER (kind = 'hit') AS hits,
       count(*) FILTER (kind = 'miss') AS misses, hits / greatest(hits + misses, 1) AS hit_rate,
       max(latency) AS max_latency
FROM windowed
WHERE before_stop OR start_s + 60 > (SELECT coalesce(max(epoch_s), '-infinity') - 120 FROM windowed WHERE before_stop)
GROUP BY start_s
