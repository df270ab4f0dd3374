-- One timer per pending key, followed from each to the next.
WITH RECURSIVE sends AS (
    SELECT record_id, cache_key, started_at, wait_s,
           least(answered_at, started_at + INTERVAL 15 SECOND) AS closed_at,
           row_number() OVER (PARTITION BY cache_key ORDER BY started_at, record_id) AS place
    FROM ${answered_sends}
), candidates AS MATERIALIZED (
    SELECT s.*, 1 + (SELECT count(*) FROM sends later
                     WHERE later.cache_key = s.cache_key AND later.place > s.place
                       AND later.started_at < s.closed_at) AS waiting
    FROM sends s
), timers AS (
    SELECT * FROM candidates WHERE place = 1
    UNION ALL
    SELECT c.* FROM timers t JOIN candidates c ON c.cache_key = t.cache_key AND c.place = t.place + t.waiting
)
SELECT record_id, cache_key, started_at AS opened_at, closed_at, if(wait_s < 15, 'answered', 'dead') AS outcome,
       waiting, floor(least(wait_s, 15) / 5)::INT AS retries
FROM timers
