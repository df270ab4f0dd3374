WITH named AS (
    SELECT *, parts[1] AS operation, array_to_string(parts[2:-2], ':') AS zone_id
    FROM (SELECT *, string_split(cache_key, ':') AS parts FROM metric_events)
    WHERE len(parts) > 2 AND parts[1] IN ('count', 'area', 'density', 'dist')
)
SELECT ['both', 'operation', 'zone', 'total'][grouping(operation, zone_id) + 1] AS grain, operation, zone_id,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'dlq') AS dlq, count(*) FILTER (kind = 'eviction') AS evictions,
       hits / greatest(hits + misses, 1) AS hit_rate, avg(latency) FILTER (kind = 'response') AS avg_latency
FROM named GROUP BY CUBE (operation, zone_id) HAVING count(*) > 0
