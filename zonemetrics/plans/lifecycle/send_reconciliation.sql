WITH sent AS (
    SELECT cache_key, started_at, coalesce(retry_count, 0) AS attempt, count(*) AS n FROM work_items GROUP BY ALL
), answered AS (
    SELECT cache_key, started_at, coalesce(retry_count, 0) AS attempt, count(*) AS n
    FROM responses WHERE cache_key IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
)
SELECT cache_key, started_at, attempt, coalesce(s.n, 0) AS n_sent, coalesce(a.n, 0) AS n_answered,
       CASE WHEN a.n IS NULL THEN 'lost' WHEN s.n IS NULL THEN 'orphan' ELSE 'duplicated' END AS problem
FROM sent s FULL JOIN answered a USING (cache_key, started_at, attempt)
WHERE n_sent <> 1 OR n_answered <> 1
