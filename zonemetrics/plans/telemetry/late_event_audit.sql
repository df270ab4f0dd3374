WITH fronts AS (
    SELECT *, max(sec) OVER (ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM (SELECT DISTINCT * FROM ${timed_events})
)
SELECT record_id, service, kind, front - sec AS behind_s,
       (sec // 30 * 30 + 30 <= front - 120)::INT + (sec // 30 * 30 + 60 <= front - 120)::INT AS windows_lost
FROM fronts WHERE windows_lost > 0
