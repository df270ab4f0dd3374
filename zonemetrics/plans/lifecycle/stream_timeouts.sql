SELECT cache_key, opened_at AS started_at, attempt AS retry_count, opened_at + to_seconds(5 * attempt) AS due_at,
       attempt < 3 AS resent
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM ${timers}) WHERE attempt <= retries
