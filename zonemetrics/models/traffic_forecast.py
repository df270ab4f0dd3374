"""Forecast the request count of each operation one minute ahead.

The model uses the previous minute's count as a baseline and learns its mean reversion towards longer moving
averages. It has no intercept, so one model fits both high- and low-traffic operations.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    nullif,
    percentile_approx,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.functions.times import DAY_S, MINUTE_S, floor_to
from zonemetrics.models.training import (
    SCORE_DECIMALS,
    feature_vector,
    build_training_set,
)
from zonemetrics.operators.requests import JUNK, op_class
from zonemetrics.session import materialize
from zonemetrics.settings import OPERATIONS

SPANS_MINUTES = (3, 10, 30)
FEATURES = [f"pull_{minutes}m" for minutes in SPANS_MINUTES]

# Down-weight minutes whose label or features exceed this multiple of the 98th percentile of nonzero absolute changes.
_INFLUENCE_FACTOR = 2


def build_minute_examples(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``actual`` count, previous count ``last`` and :data:`FEATURES` per operation class and minute.

    The series is zero-filled and runs from the first request, or ``cutoff`` if earlier, to the last request.
    It is partitioned by day, with a lookback overlap into the previous day.
    """
    minute, day = col("minute"), col("day")
    ts_minute = floor_to(unix_seconds("ts"), MINUTE_S).alias("minute")
    counts = materialize(
        requests.groupBy(ts_minute, op_class().alias("op_class")).agg(
            count("*").alias("actual")
        )
    )
    cutoff_minute = floor_to(unix_seconds(lit(cutoff)), MINUTE_S)
    time_range = counts.agg(
        least(F.min(minute), cutoff_minute).alias("begin"), F.max(minute).alias("end")
    )
    days = sequence(floor_to("begin", DAY_S), "end", lit(DAY_S))
    lookback_start = greatest("begin", day - max(SPANS_MINUTES) * MINUTE_S)
    grid = (
        time_range.select("begin", "end", explode(days).alias("day"))
        .repartition(day)
        .withColumn(
            "minute",
            explode(
                sequence(lookback_start, least("end", day + DAY_S - 1), lit(MINUTE_S))
            ),
        )
        .select(day, minute, explode(lit([*OPERATIONS, JUNK])).alias("op_class"))
    )
    series = grid.join(counts, ["minute", "op_class"], "left").withColumn(
        "actual", null_to_zero("actual")
    )
    window = Window.partitionBy("op_class", day).orderBy(minute)
    prev_count = lag("actual", default=0).over(window)
    reversion_features = {
        name: null_to_zero(avg("actual").over(window.rowsBetween(-minutes, -1)))
        - prev_count
        for name, minutes in zip(FEATURES, SPANS_MINUTES)
    }
    examples = series.withColumns({"last": prev_count, **reversion_features}).filter(
        minute >= day
    )
    return examples.select(
        timestamp_seconds(minute).alias("minute_start"),
        "op_class",
        "actual",
        "last",
        *FEATURES,
    )


def forecast_traffic(
    requests: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the minutes before ``cutoff``, save the model, and return a ``forecast`` for each remaining minute."""
    examples = materialize(
        build_minute_examples(requests, cutoff).withColumn(
            "change", col("actual") - col("last")
        )
    )
    history = examples.filter(col("minute_start") < cutoff)
    training_set = build_training_set(
        history, FEATURES, "change", [0.0], _bounded_influence_weight(history)
    )
    estimator = LinearRegression(
        fitIntercept=False, solver="normal", regParam=1e-6, weightCol="weight"
    )
    estimator.fit(training_set).save(model_path)

    holdout = examples.filter(col("minute_start") >= cutoff).select(
        "*", feature_vector(FEATURES)
    )
    forecast = F.round(
        greatest(col("last") + col("prediction"), lit(0.0)), SCORE_DECIMALS
    )
    predictions = LinearRegressionModel.load(model_path).transform(holdout)
    return predictions.select(
        "minute_start", "op_class", "actual", forecast.alias("forecast")
    )


def _bounded_influence_weight(examples: DataFrame) -> Column:
    """Return a sample weight that prevents a single traffic spike from dominating the least-squares fit."""
    p98_change = examples.agg(
        percentile_approx(F.abs(nullif("change", lit(0))), 0.98)
    ).scalar()
    magnitude = greatest(*[F.abs(name) for name in ("change", *FEATURES)])
    return least(try_divide(_INFLUENCE_FACTOR * p98_change, magnitude) ** 2, lit(1.0))
