"""Detect benchmark contamination in training documents with an inverted index, using only DataFrame functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    when,
)

from zonemetrics.llm.columns import (
    DOC_KEY_COLUMNS,
    document_key,
    positions,
    text_or_empty,
    word_count,
    wrapped,
)
from zonemetrics.llm.inverted_index import (
    TERM_PATTERN,
    build_postings,
    search,
    extract_terms,
    build_vocabulary,
)
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import broadcast_if_small


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Search ``docs`` for every n-gram of ``ngram_size`` words in the ``benchmark`` rows (item_id, text).

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match),
    ``items`` (ids of items with an exact match, as sorted strings), ``contaminated`` and ``near_items`` (ids of
    other items with an n-gram whose words all occur within ``slop`` of their expected positions, e.g. after a
    small edit).

    Matching ignores ASCII case and punctuation. An item shorter than ``ngram_size`` is treated as one n-gram.
    Null and empty texts have no words and match nothing. Items with a null id count towards ``n_hit`` but are not
    listed, and listed ids are deduplicated. Documents are evaluated independently, so their ids may be null or
    duplicated, and duplicate rows get the same result. Long texts are indexed in full. An empty benchmark yields
    no matches, empty ``docs`` yields no rows, and extra columns are ignored.
    """
    counts = docs.select(
        "doc_id",
        *document_key(),
        word_count(text_or_empty(), TERM_PATTERN).alias("n_words")
    )
    empty_array = array().cast("array<string>")
    joined = counts.join(
        _compute_contamination(docs, benchmark, ngram_size, slop),
        DOC_KEY_COLUMNS,
        "left",
    ).fillna({"n_hit": 0})
    return joined.select(
        "doc_id",
        "n_words",
        "n_hit",
        coalesce("items", empty_array).alias("items"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce("near_items", empty_array).alias("near_items"),
    )


def keep_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no exact match, preserving all columns."""
    contaminated = _compute_contamination(docs, benchmark, ngram_size, slop=0).select(
        *DOC_KEY_COLUMNS
    )
    return (
        wrapped(docs, *document_key())
        .join(broadcast_if_small(contaminated), DOC_KEY_COLUMNS, "anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, slop: int
) -> DataFrame:
    """Compute ``n_hit``, ``items`` and ``near_items`` for each document key with at least one match."""
    if ngram_size < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop must not be negative."
        )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        phrases = scratch.write(_extract_phrases(benchmark, ngram_size))
        vocabulary = scratch.write(build_vocabulary(phrases))
        index = scratch.write(build_postings(docs, vocabulary))
        matches = search(scratch, index, phrases, slop, vocabulary).join(
            phrases.select("phrase", "items"), "phrase"
        )
        return scratch.keep(_aggregate_by_document(scratch.write(matches)))


def _extract_phrases(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its ``phrase`` id, ``terms`` and the ``items`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        extract_terms(text_or_empty()).alias("terms"),
    )
    starts = positions(
        greatest(size("terms") - ngram_size + 1, least(size("terms"), lit(1)))
    )
    ngrams = items.withColumn(
        "terms",
        explode(transform(starts, lambda i: F.slice("terms", i + 1, ngram_size))),
    )
    distinct_ngrams = ngrams.groupBy("terms").agg(collect_set("item").alias("items"))
    return distinct_ngrams.withColumn("phrase", monotonically_increasing_id())


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    end = col("start") + col("length")
    preceding_rows = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    hits = (
        matches.filter("exact")
        .withColumn("new", new_hits)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sum("new").alias("n_hit"))
    )
    exact_ids = sort_array(collect_set(when(col("exact"), col("item"))))
    exploded = matches.select(
        *DOC_KEY_COLUMNS, "exact", explode_outer("items").alias("item")
    )
    items = exploded.groupBy(*DOC_KEY_COLUMNS).agg(
        exact_ids.alias("items"),
        sort_array(array_except(collect_set("item"), exact_ids)).alias("near_items"),
    )
    return items.join(hits, DOC_KEY_COLUMNS, "left")
