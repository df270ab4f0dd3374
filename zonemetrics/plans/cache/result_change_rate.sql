WITH compared AS (
    SELECT cache_key, ts,
           result_json <> lag(result_json) OVER (PARTITION BY cache_key ORDER BY ts, record_id) AS changed
    FROM responses WHERE cache_key <> '' AND result_json IS NOT NULL
)
SELECT cache_key, count(changed) AS refreshes, count(*) FILTER (changed) AS changes,
       changes / refreshes AS change_rate, max(ts) FILTER (changed) AS last_changed_at
FROM compared GROUP BY cache_key HAVING refreshes > 0
