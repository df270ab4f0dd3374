WITH minutes AS (
    SELECT sec // 60 AS minute_number, count(*) AS responses, quantile_disc(latency, 0.5) AS median_latency
    FROM ${timed_events} WHERE kind = 'response' AND latency IS NOT NULL GROUP BY minute_number
)
SELECT to_timestamp(m.minute_number * 60) AS minute_start, m.responses, m.median_latency,
       CASE WHEN count(e.minute_number) >= 5 THEN quantile_disc(e.median_latency, 0.5) END AS baseline,
       coalesce(m.median_latency > 3 * baseline, false) AS anomalous
FROM minutes m LEFT JOIN minutes e ON e.minute_number BETWEEN m.minute_number - 60 AND m.minute_number - 1
GROUP BY m.minute_number, m.responses, m.median_latency
