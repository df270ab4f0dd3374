WITH reported AS ${accepted_posts}
SELECT * EXCLUDE (window_end, p50_latency, p95_latency) FROM ${window_report}
