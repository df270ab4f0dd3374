WITH RECURSIVE records AS MATERIALIZED (SELECT DISTINCT * FROM ${timed_lookups}),
refreshes AS (
    SELECT cache_key, min(epoch_s) AS start_s FROM records GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min(epoch_s) FROM refreshes JOIN records USING (cache_key)
    WHERE epoch_s >= start_s + 60 GROUP BY cache_key
)
SELECT cache_key, count(*) AS lookups, count(*) FILTER (kind = 'miss') AS misses, min_refreshes,
       1 - min_refreshes / lookups AS best_hit_rate
FROM records JOIN (SELECT cache_key, count(*) AS min_refreshes FROM refreshes GROUP BY cache_key) USING (cache_key)
GROUP BY cache_key, min_refreshes
