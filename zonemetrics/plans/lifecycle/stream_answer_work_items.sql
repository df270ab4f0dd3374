WITH asking AS (SELECT record_id, unnest(request) FROM work_items)
SELECT record_id, cache_key, started_at, coalesce(retry_count, 0) AS retry_count, a.* EXCLUDE (record_id)
FROM work_items JOIN ${answers} a USING (record_id)
