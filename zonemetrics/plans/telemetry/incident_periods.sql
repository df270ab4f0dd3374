WITH degraded AS (
    SELECT sec // 60 AS minute_number, count(*) AS events, count(*) FILTER (kind = 'retry') AS retries,
           count(*) FILTER (kind = 'dlq') AS dlq
    FROM ${timed_events} GROUP BY minute_number HAVING 10 * retries >= events
)
SELECT to_timestamp(60 * min(minute_number)) AS started_at, to_timestamp(60 * max(minute_number) + 60) AS recovered_at,
       count(*)::INT AS n_minutes, sum(events)::BIGINT AS events, sum(retries)::BIGINT AS retries,
       sum(dlq)::BIGINT AS dlq, max(retries / events) AS peak_retry_rate
FROM (SELECT *, minute_number - row_number() OVER (ORDER BY minute_number) AS run FROM degraded) GROUP BY run
