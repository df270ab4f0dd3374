WITH policies AS (
    SELECT timeout_s, unnest([0, 1, 2, 3]) AS max_retries FROM (SELECT unnest([1, 2, 5, 10]) AS timeout_s)
), waits AS (
    SELECT record_id, answered_at, coalesce(wait_s, 'infinity') AS wait_s, unnest([1, 2, 5, 10]) AS timeout_s
    FROM ${answered_sends}
)
SELECT timeout_s, max_retries, count(record_id) AS n_items,
       coalesce(sum(least(floor(wait_s / timeout_s), max_retries))
                FILTER (record_id IS NOT NULL), 0)::BIGINT AS resends,
       count(*) FILTER (wait_s >= timeout_s * (max_retries + 1)) AS dead,
       count(answered_at) FILTER (wait_s >= timeout_s * (max_retries + 1)) AS dead_but_answered,
       dead / greatest(n_items, 1) AS dead_rate
FROM policies LEFT JOIN waits USING (timeout_s) GROUP BY timeout_s, max_retries
