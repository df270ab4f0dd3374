WITH messages AS (FROM metric_messages), reported AS ${decoded_events}
SELECT * EXCLUDE (unknowns) FROM ${window_report}
