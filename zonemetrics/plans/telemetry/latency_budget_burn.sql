WITH periods AS (
    SELECT service, sec // 300 * 300 AS start_s, count(*) AS outcomes,
           count(*) FILTER (kind = 'dlq' OR latency >= 5) AS failures
    FROM ${timed_events} WHERE kind = 'dlq' OR kind = 'response' AND latency IS NOT NULL GROUP BY ALL
)
SELECT p.service, to_timestamp(p.start_s) AS period_start, p.outcomes, p.failures,
       100 * p.failures / p.outcomes AS burn_rate,
       100 * sum(e.failures) FILTER (e.start_s > p.start_s - 3600)
           / sum(e.outcomes) FILTER (e.start_s > p.start_s - 3600) AS hour_burn_rate,
       100 * sum(e.failures) / sum(e.outcomes) AS total_burn_rate
FROM periods p JOIN periods e ON e.service IS NOT DISTINCT FROM p.service AND e.start_s <= p.start_s
GROUP BY p.service, p.start_s, p.outcomes, p.failures
