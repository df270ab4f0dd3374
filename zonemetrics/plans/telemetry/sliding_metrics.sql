WITH reported AS (SELECT * REPLACE (CASE kind WHEN 'response' THEN latency END AS latency) FROM metric_events)
SELECT * EXCLUDE (unknowns) FROM ${window_report}
