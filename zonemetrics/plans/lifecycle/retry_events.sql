SELECT record_id, attempt, cache_key, started_at + to_seconds(5 * attempt) AS due_at, attempt < 3 AS resent
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM ${answered_sends})
WHERE wait_s IS NULL OR wait_s >= 5 * attempt
