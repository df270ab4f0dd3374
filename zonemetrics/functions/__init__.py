"""Column expressions that use only Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot do so across a
    generator, so downstream filters do not re-evaluate an expensive expression.
    """
    return explode_outer(array(col))
