WITH received AS (
    SELECT request_id, count(*) AS copies, min(ts) AS received_at
    FROM requests WHERE request_id IS NOT NULL GROUP BY request_id
), sent AS (
    SELECT request.request_id AS request_id, count(*) AS sends FROM work_items GROUP BY ALL
), answered AS (
    SELECT w.request.request_id AS request_id, count(DISTINCT r.record_id) AS answers, min(r.ts) AS answered_at
    FROM work_items w JOIN responses r USING (cache_key, started_at) GROUP BY ALL
)
SELECT request_id, copies, received_at, coalesce(sends, 0) AS sends, coalesce(answers, 0) AS answers, answered_at,
       (epoch_us(answered_at) - epoch_us(received_at)) / 1e6 AS total_s,
       CASE WHEN sends IS NULL THEN 'not_forwarded'
            WHEN answers IS NULL THEN 'unanswered' ELSE 'answered' END AS outcome
FROM received LEFT JOIN sent USING (request_id) LEFT JOIN answered USING (request_id)
