"""Apply a DataFrame transformation iteratively until a stop condition is met."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from zonemetrics.session import new_run_dir
from zonemetrics.sources.results import ResultTable


def repeat_until(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``transform`` until ``is_done`` returns true, writing each iteration's result to shared storage.

    Checkpointing is not enough: it preserves Spark's size estimate, which every join multiplies, so after a
    dozen iterations query planning stalls on numbers with millions of digits. A written table has its actual size.
    """
    table = ResultTable(df.sparkSession, new_run_dir(df.sparkSession, "passes"))
    while not is_done(df := table.replace(df).read()):
        df = transform(df)
    return df
