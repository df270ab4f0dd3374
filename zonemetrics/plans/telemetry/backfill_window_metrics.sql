WITH reported AS (FROM metric_events)
SELECT * EXCLUDE (unknowns) FROM ${window_report}
