"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so documents are split into *segments* of lines that occur more than
once. The suffixes of the distinct segments are sorted. Adjacent suffixes whose longest common prefix (LCP) reaches
the minimum run length form an interval holding every occurrence of that run. The first occurrence is kept and the
rest are duplicates. Overlapping duplicates are merged into maximal runs. Only DataFrame functions are used, and
the text is shuffled once, to remove the runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from zonemetrics.llm.columns import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    let,
    positions,
    text_or_empty,
    wrapped,
)
from zonemetrics.llm.ordering import with_preceding_aggregates
from zonemetrics.llm.prefix_doubling import SuffixArray, build_suffix_array
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import lookup_join


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs of ``min_lines`` or more lines, keeping the first occurrence.

    By default every duplicate line is removed, regardless of the surrounding lines.

    Returns, per input row, ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, ``runs`` (the maximal
    removed runs as half-open line ranges) and ``longest_repeat``, the length in lines of the longest qualifying run
    in the document that also occurs at any other position, earlier or later.

    Lines are split on ``\\n`` and compared by 64-bit hash, without normalization. Lines without a word neither count
    toward nor interrupt a run, and are removed with the enclosing run. Occurrences are ordered by id (nulls last)
    and then by line, so duplicates within a document are removed too. A text hash breaks ties between different
    texts with the same id. Rows with the same id and text are one document and get the same result. A null or
    empty text has no lines and is unchanged. Long texts are not truncated, empty input gives empty output, and
    other columns are ignored.
    """
    return _remove_duplicate_runs(docs, min_lines).select(
        "row.doc_id", "text", "n_lines", "n_removed", "runs", "longest_repeat"
    )


def keep_first_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Deduplicate texts as in :func:`remove_repeated_lines`, dropping documents that lose all their words.

    All columns are preserved; ``n_chars``, if present, is recomputed for modified texts.
    """
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    deduplicated = _remove_duplicate_runs(docs, min_lines).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _remove_duplicate_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        segments = scratch.write(
            _find_repeated_sequences(scratch.write(_assign_line_ids(docs)), min_lines)
        )
        distinct = segments.groupBy("symbols").agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
        sequences = scratch.write(
            distinct.withColumn("sequence", monotonically_increasing_id())
        )
        annotated = _annotate_repeats(
            scratch, sequences, build_suffix_array(scratch, sequences), min_lines
        )
        doc_runs = scratch.keep(
            _runs_per_document(segments.join(annotated, "symbols"), min_lines)
        )

    # Force a sort-merge join: the runs grow with the corpus, so must not be broadcast however well they compress.
    joined = wrapped(docs, *document_key()).join(
        doc_runs.hint("merge"), DOC_KEY_COLUMNS, "left"
    )
    runs = coalesce("runs", array().cast(doc_runs.schema["runs"].dataType))
    text = col("row.text")
    return joined.select(
        "row",
        when(size(runs) > 0, _remove_runs(text, col("runs")))
        .otherwise(text)
        .alias("text"),
        when(text != "", size(split(text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        aggregate(
            runs, lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
        ).alias("n_removed"),
        runs.alias("runs"),
        coalesce("longest_repeat", lit(0)).cast("long").alias("longest_repeat"),
    )


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Return one row per line containing a word.

    ``number`` is its index among all lines, ``ordinal`` its index among lines with a word, and ``symbol`` its hash.
    """

    def hash_line(line: Column, number: Column) -> Column:
        return when(
            line.rlike(WORD_PATTERN),
            struct(number.alias("number"), xxhash64(line).alias("symbol")),
        )

    keyed = docs.select(*document_key(), split(text_or_empty(), "\n").alias("lines"))
    hashed_lines = posexplode(array_compact(transform("lines", hash_line))).alias(
        "ordinal", "line"
    )
    return keyed.select(*DOC_KEY_COLUMNS, hashed_lines).select(
        *DOC_KEY_COLUMNS, "ordinal", "line.*"
    )


def _find_repeated_sequences(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the maximal segments of non-unique lines, with their ``place``, ``symbols`` and line ``numbers``."""
    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    segment_id = col("ordinal") - dense_rank().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("ordinal")
    )
    repeated_lines = lookup_join(
        lines, repeated_symbols, ["symbol"], "semi"
    ).withColumn("skipped", segment_id)
    segments = repeated_lines.groupBy(*DOC_KEY_COLUMNS, "skipped").agg(
        F.min("ordinal").alias("ordinal"),
        sort_array(collect_set(struct("number", "symbol"))).alias("lines"),
    )
    return segments.filter(size("lines") >= min_lines).select(
        struct(*DOC_KEY_COLUMNS, "ordinal").alias("place"),
        col("lines.symbol").alias("symbols"),
        col("lines.number").alias("numbers"),
    )


def _annotate_repeats(
    scratch: Scratch, sequences: DataFrame, suffix_array: SuffixArray, min_lines: int
) -> DataFrame:
    """Add ``longest_repeat`` and ``copy_offsets``, the starts of duplicate runs in a sequence's first occurrence."""
    interval_start = when(col("lcp") < min_lines, col("rank"))
    scanned = with_preceding_aggregates(
        suffix_array.ranks, F.max, last_opened=interval_start, previous=col("rank")
    )
    # An LCP value applies to both of the adjacent suffixes.
    neighbours = array(
        struct("rank", coalesce(interval_start, "last_opened").alias("interval")),
        struct(col("previous").alias("rank"), lit(None).cast("long").alias("interval")),
    )
    neighbour_lcps = scanned.select("lcp", inline(neighbours))
    ranks = neighbour_lcps.groupBy("rank").agg(
        F.max("lcp").alias("lcp"), F.max("interval").alias("interval")
    )
    suffixes = suffix_array.suffixes.filter(col("length") >= min_lines).join(
        sequences.drop("symbols"), "sequence"
    )
    position = col("first").withField("ordinal", col("first.ordinal") + col("offset"))
    occurrences = scratch.write(
        lookup_join(
            suffixes.withColumn("place", position).drop("first"), ranks, ["rank"]
        )
    )

    first_occurrences = occurrences.groupBy("interval").agg(
        F.min("place").alias("original")
    )
    suffix_counts = occurrences.groupBy("rank").agg(F.sum("copies").alias("equals"))
    joined = lookup_join(
        lookup_join(occurrences, first_occurrences, ["interval"]),
        suffix_counts,
        ["rank"],
    )
    repeat_length = when(col("equals") > 1, col("length")).when(
        col("lcp") >= min_lines, col("lcp")
    )
    annotations = joined.groupBy("sequence").agg(
        sort_array(
            collect_list(when(col("place") > col("original"), col("offset")))
        ).alias("copy_offsets"),
        F.max(repeat_length).alias("longest_repeat"),
    )
    return sequences.join(annotations, "sequence")


def _runs_per_document(segments: DataFrame, min_lines: int) -> DataFrame:
    def merge_runs(starts: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                starts,
                lambda pos, i: nvl(
                    F.abs(get(starts, i + step) - pos) > min_lines, lit(True)
                ),
            )

        def build_run(first: Column, last: Column) -> Column:
            line_numbers = col("numbers")
            return struct(
                line_numbers[first].alias("start"),
                (line_numbers[last + min_lines - 1] + 1).alias("end"),
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_run)

    all_offsets = positions(size("numbers") - min_lines + 1)
    starts = when(col("place") == col("first"), col("copy_offsets")).otherwise(
        all_offsets
    )
    segment_runs = segments.select(
        "place.*", let(starts, merge_runs).alias("runs"), "longest_repeat"
    )
    return segment_runs.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(flatten(collect_list("runs"))).alias("runs"),
        F.max("longest_repeat").alias("longest_repeat"),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
