"""Service constants and policy defaults. Jobs accept the policy values as arguments."""

# Supported request operations.
COUNT = "Q1"
AREA = "Q2"
DENSITY = "Q3"
COMPARE = "Q4"
HISTOGRAM = "Q5"
OPERATIONS = (COUNT, AREA, DENSITY, COMPARE, HISTOGRAM)

# Defaults for omitted request parameters, and the fallback area for unlisted zones.
DEFAULT_THRESHOLD = 0.0
DEFAULT_BINS = 5
UNLISTED_ZONE_AREA = 1.0

# Cached result TTL, response timeout per attempt, and retry limit.
RESULT_TTL_S = 60
TIMEOUT_S = 5
MAX_RETRIES = 2

# Grace period for in-flight responses before the timeout job decides an outcome.
SETTLE_S = 30

# Sliding window size, slide interval and allowed event lateness for the metrics report.
WINDOW_S = 60
SLIDE_S = 30
LATENESS_S = 120

# Service name for metric events that do not specify one.
DEFAULT_SERVICE = "cache"
