"""Explicit schemas for the input tables. Schemas are never inferred from files."""

_RECORD_SCHEMA = "record_id BIGINT, ts TIMESTAMP"
_REQUEST_BODY_SCHEMA = (
    "request_id STRING, op STRING, zone_id STRING, confidence_min DOUBLE, "
    "zone_a STRING, zone_b STRING, bins INT"
)

ZONES_SCHEMA = "zone_id STRING, zone_area DOUBLE"
FEATURES_SCHEMA = "feature_id BIGINT, zone_id STRING, area DOUBLE, confidence DOUBLE"
REQUESTS_SCHEMA = f"{_RECORD_SCHEMA}, {_REQUEST_BODY_SCHEMA}"
WORK_ITEMS_SCHEMA = f"{_RECORD_SCHEMA}, cache_key STRING, request STRUCT<{_REQUEST_BODY_SCHEMA}>, retry_count INT, started_at TIMESTAMP"
RESPONSES_SCHEMA = f"{_RECORD_SCHEMA}, cache_key STRING, result_json STRING, started_at TIMESTAMP, retry_count INT"
METRIC_EVENTS_SCHEMA = (
    f"{_RECORD_SCHEMA}, epoch_s DOUBLE, kind STRING, cache_key STRING, "
    "retry_count INT, latency DOUBLE, service STRING"
)
MESSAGES_SCHEMA = f"{_RECORD_SCHEMA}, payload STRING"

TABLE_SCHEMAS = {
    "zones": ZONES_SCHEMA,
    "features": FEATURES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "work_items": WORK_ITEMS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "metric_events": METRIC_EVENTS_SCHEMA,
    "request_messages": MESSAGES_SCHEMA,
    "dead_letter_messages": MESSAGES_SCHEMA,
    "metric_posts": MESSAGES_SCHEMA,
    "metric_messages": MESSAGES_SCHEMA,
}
