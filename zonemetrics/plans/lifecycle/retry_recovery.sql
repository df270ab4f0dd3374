WITH items AS (
    SELECT max(coalesce(w.retry_count, 0)) AS resends, (epoch_us(min(r.ts)) - epoch_us(started_at)) / 1e6 AS wait_s
    FROM work_items w LEFT JOIN responses r USING (cache_key, started_at) GROUP BY cache_key, started_at
)
SELECT resends, count(*) AS n_items, count(*) FILTER (wait_s < 15) AS in_time,
       count(*) FILTER (wait_s >= 15) AS too_late, count(*) - count(wait_s) AS unanswered,
       in_time / n_items AS recovery_rate, avg(wait_s) FILTER (wait_s < 15) AS avg_wait_s
FROM items GROUP BY resends
