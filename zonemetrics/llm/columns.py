"""Column expressions for documents and their words."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Composite document key, since ids may be null or duplicated. Rows with the same id and text are one document.
DOC_KEY_COLUMNS = ["id", "fingerprint"]


def document_key() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``. They are never null."""
    return [sort_id().alias("id"), xxhash64("text").alias("fingerprint")]


def sort_id() -> Column:
    """Return ``doc_id`` with nulls replaced by ``MAX_ID`` so that they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def wrapped(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each input row in a ``row`` struct alongside ``columns`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold in ``[0, n_folds)``, or return -1 for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def covered(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by windows of ``width`` at ``starts``, which must be sorted ascending."""

    def sum_coverage(offsets: Column) -> Column:
        increments = transform(
            offsets, lambda start, i: least(get(offsets, i + 1) - start, lit(width))
        )
        return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)

    return let(starts, sum_coverage)
