"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)

from zonemetrics.functions import ColumnOrName, as_column

MICROS = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
GRAIN_SECONDS = {"minute": MINUTE_S, "hour": HOUR_S, "day": DAY_S}


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def event_time(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Convert epoch seconds to a timestamp, rounding down to a whole second."""
    return timestamp_seconds(floor(epoch_s))


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period of the given length."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def explode_periods(timestamp: ColumnOrName, *grains: str) -> Column:
    """Generate one (``grain``, ``period_start``) row per grain ("minute", "hour" or "day")."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(timestamp, GRAIN_SECONDS[grain]).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def sliding_window(timestamp: ColumnOrName, size_s: int, slide_s: int) -> Column:
    """Return a ``window`` column of the half-open, epoch-aligned sliding windows containing ``timestamp``."""
    return window(timestamp, f"{size_s} seconds", f"{slide_s} seconds")


def plus_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + lit(seconds).cast("long") * MICROS)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds as a double."""
    return unix_micros(timestamp) / MICROS


def to_exact_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds as an exact decimal with microsecond precision."""
    return unix_micros(timestamp).cast("decimal(19,0)") * lit(Decimal("0.000001"))


def from_epoch(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond; null if out of range."""
    return timestamp_seconds(as_column(epoch_s).try_cast("decimal(17,6)"))
