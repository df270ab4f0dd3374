"""Quality rules with adaptive thresholds per language and source.

No fixed cutoff suits every source: German words are long, and code is full of symbols. So each ratio gets a
quantile sketch per language and source, and a document is rejected if it lies far outside its group's
interquartile range (IQR). A fixed percentile would discard part of even a clean source; IQR fences do not.
Only DataFrame functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from zonemetrics.llm import quantile_sketch
from zonemetrics.llm.columns import (
    WORD_PATTERN,
    covered,
    let,
    positions,
    text_or_empty,
    words,
    wrapped,
)
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import broadcast_if_small, lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_GROUP_COLUMNS = ["lang", "source"]
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class QualityRule(NamedTuple):
    """A ratio of two counts, whose sampling error grows as the sample size ``draws`` (words or lines) shrinks.

    ``least_spread`` is a floor on the IQR, for quartiles that nearly coincide. Sampling error can widen the spread
    only up to ``chance_limit``, so that short texts can still fail the rule.
    """

    part: str
    whole: str
    draws: str
    least_spread: float
    chance_limit: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule(
        "word_chars", "n_words", "n_words", 0.1, 1.0, two_sided=True
    ),
    "symbols": QualityRule("n_symbols", "n_words", "n_words", 0.0025, 0.025),
    # The sample size is in words because capitals cluster by word, as in acronyms and keys.
    "capitals": QualityRule("n_capitals", "word_chars", "n_words", 0.002, 0.08),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", "n_lines", 0.05, 0.15),
    "stutter": QualityRule("n_stutters", "n_words", "n_words", 0.004, 0.06),
}


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs``, which must also have ``lang`` and ``source``.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated 8-grams);
    ``base_failed`` for texts too short or repetitive to evaluate; ``kept``; and ``broken_rules``.

    A rule fails if its ratio is more than ``iqr_multiplier`` times the spread beyond the group's quartiles. The
    spread is the IQR, widened by the standard error of the ratio for a text of this length.

    Texts that fail the base checks, including null and empty texts, are excluded from the sketches. A group with
    fewer than ``min_group_size`` remaining texts falls back to the merged sketches of its language, then of the
    corpus. A null language or source is grouped like any other value. Thresholds are inclusive, and duplicate rows
    each count. Long texts are not truncated, ids do not affect the result, empty input gives empty output, and
    other columns are ignored.
    """
    evaluated = _apply_rules(
        docs.select("doc_id", *_GROUP_COLUMNS, text_or_empty().alias("text")),
        iqr_multiplier,
        min_group_size,
    )
    return evaluated.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def filter_by_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns. The texts are not shuffled."""
    evaluated = _apply_rules(
        wrapped(docs, *_GROUP_COLUMNS, text_or_empty().alias("text")),
        iqr_multiplier,
        min_group_size,
    )
    return evaluated.filter("kept").select("row.*")


def _apply_rules(
    df: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    with Scratch(df.sparkSession, "quality-rules") as scratch:
        metrics = scratch.keep(_compute_text_metrics(df))
        ratios = create_map(
            *[
                part
                for name, rule in RULES.items()
                for part in (lit(name), _ratio(rule))
            ]
        )
        values = metrics.filter(~col("base_failed")).select(
            *_GROUP_COLUMNS, explode(ratios).alias("rule", "value")
        )
        sketches = scratch.write(
            quantile_sketch.sketch(values, [*_GROUP_COLUMNS, "rule"], col("value"))
        )
        quartiles = scratch.keep(_group_quartiles(sketches, min_group_size))
    violations = [
        when(~_within_fences(rule, col(f"{name}_quartiles"), iqr_multiplier), name)
        for name, rule in RULES.items()
    ]
    joined = lookup_join(metrics, broadcast_if_small(quartiles), _GROUP_COLUMNS)
    evaluated = joined.withColumn("broken_rules", array_compact(array(*violations)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def _ratio(rule: QualityRule) -> Column:
    return try_divide(rule.part, rule.whole)


def _within_fences(
    rule: QualityRule, quartiles: Column, iqr_multiplier: float
) -> Column:
    lower = quartiles["lower"]
    upper = quartiles["upper"]
    iqr = greatest(upper - lower, lit(rule.least_spread))
    # Poisson approximation: a count's standard deviation is the square root of its expected value, floored at 1.
    std_error = try_divide(
        sqrt(greatest(upper * col(rule.draws), lit(1.0))), rule.draws
    )
    margin = iqr_multiplier * greatest(
        iqr, least(iqr + std_error, lit(rule.chance_limit))
    )
    return _ratio(rule).between(
        lower - margin if rule.two_sided else lit(0.0), upper + margin
    )


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its count metrics and the ``base_failed`` flag."""
    text = col("text")
    tokens = col("tokens")
    lines = col("lines")
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    tokenized = df.withColumns(
        {
            "tokens": words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return metrics.withColumn("base_failed", base_failed).drop(
        "text", "tokens", "lines"
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_entries, i - 1)["hash"], get(sorted_entries, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        n_covered = covered(let(sort_array(entries), find_repeat_starts), REPEAT_WINDOW)
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    starts = positions(size(tokens) - REPEAT_WINDOW + 1)
    return let(
        transform(starts, lambda i: xxhash64(F.slice(tokens, i + 1, REPEAT_WINDOW))),
        count_covered_words,
    )


def _group_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Return one row per language and source, with a ``<rule>_quartiles`` column for each rule."""

    def compute_quartiles(scope: str, *group_cols: str) -> DataFrame:
        merged = quantile_sketch.merge(sketches, [*group_cols, "rule"])
        quartiles = quantile_sketch.quantiles(
            merged, [*group_cols, "rule"], lower=0.25, upper=0.75
        )
        return quartiles.select(
            *group_cols, "rule", struct("n", "lower", "upper").alias(scope)
        )

    scopes = lookup_join(
        compute_quartiles("own", *_GROUP_COLUMNS),
        compute_quartiles("language", "lang"),
        ["lang", "rule"],
    )
    selected_quartiles = (
        when(col("own.n") >= min_group_size, col("own"))
        .when(col("language.n") >= min_group_size, col("language"))
        .otherwise(col("corpus"))
    )
    columns = [
        F.max(when(col("rule") == name, selected_quartiles)).alias(f"{name}_quartiles")
        for name in RULES
    ]
    return (
        scopes.join(broadcast(compute_quartiles("corpus")), "rule")
        .groupBy(*_GROUP_COLUMNS)
        .agg(*columns)
    )
