SELECT p.record_id, a.record_id IS NOT NULL AS accepted, a.* EXCLUDE (record_id)
FROM metric_posts p LEFT JOIN ${accepted_posts} a ON a.record_id = p.record_id
