WITH uses AS (
    SELECT cache_key, coalesce(confidence_min, 0) AS threshold, count(*) AS n
    FROM ${keyed_requests} WHERE cache_key IS NOT NULL GROUP BY ALL
)
SELECT cache_key, sum(n)::BIGINT AS n_requests, count(*) AS n_thresholds,
       first(threshold ORDER BY n DESC, threshold) AS main_threshold, (sum(n) - max(n))::BIGINT AS at_risk
FROM uses GROUP BY cache_key HAVING count(*) > 1
