"""Queueing delay estimates for the logged sends, given a pool of responders that each handle one at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    unix_micros,
)

from zonemetrics.functions.times import HOUR_S, MICROS, period_start
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.session import materialize
from zonemetrics.settings import TIMEOUT_S


def pool_sizing(
    work_items: DataFrame,
    pool_sizes: tuple[int, ...] = (1, 2, 4, 8, 16),
    service_s: float = 0.5,
    timeout_s: int = TIMEOUT_S,
) -> DataFrame:
    """Compute send counts, wait times and timeouts per pool size (``responders``) and hour of arrival.

    All sends share one FIFO queue, ordered by time and then id, and each takes ``service_s``. Assignment is
    therefore round-robin and needs no simulation: a responder starts its k-th send at
    ``k * service_s + max(arrival_j - j * service_s)``, taken over its sends j <= k.
    """
    service_micros = round(service_s * MICROS)
    order_cols = ["ts", "record_id"]
    queue = materialize(
        with_running_aggregates(
            work_items.select(*order_cols),
            [],
            order_cols,
            place=RunningAggregate(F.sum, lit(1)),
        )
    )
    pool_size = col("responders")
    position = col("place")
    assigned = queue.withColumn(
        "responders", explode(lit(list(pool_sizes)))
    ).withColumn("responder", position % pool_size)
    adjusted_arrival = unix_micros("ts") - floor(position / pool_size) * service_micros
    scheduled = with_running_aggregates(
        assigned,
        ["responders", "responder"],
        ["place"],
        latest=RunningAggregate(F.max, adjusted_arrival),
    )
    wait_micros = col("latest") - adjusted_arrival
    return scheduled.groupBy(
        pool_size, period_start("ts", HOUR_S).alias("hour_start")
    ).agg(
        count("*").alias("sends"),
        (avg(wait_micros) / MICROS).alias("avg_wait_s"),
        (F.max(wait_micros) / MICROS).alias("max_wait_s"),
        count_if(wait_micros + service_micros >= timeout_s * MICROS).alias("timed_out"),
    )
