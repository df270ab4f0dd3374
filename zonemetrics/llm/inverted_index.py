"""Positional inverted index and phrase search, implemented with DataFrame functions.

Phrase search starts from the rarest term. Subtracting that term's offset in the phrase from its postings gives
the candidate start positions. These are intersected with the postings of the next rarest term, which leaves very
few candidates, and only then with the long posting lists of the common terms. The join keys include document and
position, so a common term is spread across all tasks instead of causing skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
)

from zonemetrics.llm.columns import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    document_key,
    text_or_empty,
    words,
)
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import broadcast_if_small, fits_broadcast, lookup_join

# Terms are delimited by ASCII control characters, whitespace and punctuation. The separators are listed individually
# because Java's regex engine uses a lookup table for those, but tests ranges in sequence at several times the cost.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
TERM_PATTERN = f"[^{_SEPARATORS}]+"

_RARE_TERMS = 2
_CELL_POSITIONS = 32
_BROADCAST_BYTES_PER_KEY = 128
_MATCH_COLUMNS = [*DOC_KEY_COLUMNS, "phrase", "start", "length"]


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms, lowercasing ASCII letters only."""
    return words(ascii_lower(text), TERM_PATTERN)


def build_vocabulary(phrases: DataFrame) -> DataFrame:
    """Assign a unique ``number`` to each distinct ``term``. Materialize the result before use to keep ids stable."""
    terms = phrases.select(explode("terms").alias("term")).distinct()
    return terms.withColumn("number", monotonically_increasing_id())


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return one row per term occurrence, with the document key, ``position`` and ``term``.

    If the phrases are known in advance, pass their ``vocabulary`` to index only their terms. Terms are then encoded
    as numeric ids, which are cheaper to write, read and compare than strings.
    """
    keyed_docs = docs.select(*document_key(), text_or_empty().alias("text"))
    postings = keyed_docs.select(
        *DOC_KEY_COLUMNS,
        posexplode(extract_terms(col("text"))).alias("position", "term"),
    )
    return postings if vocabulary is None else _encode_terms(postings, vocabulary)


def search(
    scratch: Scratch,
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Find all matches of ``phrases`` (rows of a unique ``phrase`` and its ``terms``) in materialized ``postings``.

    Returns the document key, ``phrase``, ``start``, ``length`` and ``exact``. A phrase matches if every term occurs
    within ``slop`` positions of its expected position relative to the rarest term. The match is exact if every term
    is at its expected position. If the postings were built with a ``vocabulary``, pass the same one here.
    """
    ranked_terms = scratch.write(_rank_terms_by_rarity(postings, phrases, vocabulary))
    rarest_terms = ranked_terms.filter(col("rarity") == 1)
    rarest_postings = postings.join(
        broadcast_if_small(rarest_terms.select("term")), "term", "semi"
    ).distinct()
    start = (col("position") - col("offset")).alias("start")
    matches = rarest_postings.join(broadcast_if_small(rarest_terms), "term").select(
        *DOC_KEY_COLUMNS, "phrase", start, "length"
    )
    matches = matches.withColumn("exact", lit(True))

    # A phrase with too few terms for a step reuses its last-ranked term.
    rare_terms = ranked_terms.filter(col("rarity") == least("length", lit(_RARE_TERMS)))
    common_terms = ranked_terms.filter(
        col("rarity") >= least("length", lit(_RARE_TERMS + 1))
    )
    matches = scratch.write(_intersect_postings(matches, postings, rare_terms, slop))
    candidate_docs = scratch.write(matches.select("fingerprint").distinct())
    if fits_broadcast(candidate_docs, lit(_BROADCAST_BYTES_PER_KEY)):
        postings = postings.join(broadcast(candidate_docs), "fingerprint", "semi")
    return _intersect_postings(matches, postings, common_terms, slop)


def _encode_terms(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``term`` with its vocabulary id, dropping rows with out-of-vocabulary terms."""
    return (
        df.join(broadcast_if_small(vocabulary), "term")
        .drop("term")
        .withColumnRenamed("number", "term")
    )


def _rank_terms_by_rarity(
    postings: DataFrame, phrases: DataFrame, vocabulary: DataFrame | None
) -> DataFrame:
    """Return each phrase term with its ``offset`` and ``rarity`` rank, where 1 is the shortest posting list."""
    terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    terms = terms if vocabulary is None else _encode_terms(terms, vocabulary)
    terms_with_counts = lookup_join(terms, postings.groupBy("term").count(), ["term"])
    rarity = row_number().over(
        Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "offset")
    )
    return terms_with_counts.withColumn("rarity", rarity).drop("count")


def _intersect_postings(
    matches: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the matches where all given ``terms`` of the phrase occur within ``slop`` of their expected positions."""
    required_count = count("*").over(Window.partitionBy("phrase")).alias("needed")
    required_terms = matches.join(
        broadcast_if_small(terms.select("phrase", "offset", "term", required_count)),
        "phrase",
    )
    expected_position = col("start") + col("offset")
    cells = sequence(_cell(expected_position - slop), _cell(expected_position + slop))
    term_postings = postings.join(
        broadcast_if_small(terms.select("term")), "term", "semi"
    )
    candidates = required_terms.withColumn("cell", explode(cells)).join(
        term_postings.withColumn("cell", _cell(col("position"))),
        [*DOC_KEY_COLUMNS, "term", "cell"],
    )
    distance = F.abs(col("position") - expected_position)
    grouped_by_term = candidates.filter(distance <= slop).groupBy(
        *_MATCH_COLUMNS, "needed", "offset"
    )
    term_matches = grouped_by_term.agg(
        F.max(col("exact") & (distance == 0)).alias("exact")
    )
    match_counts = term_matches.groupBy(*_MATCH_COLUMNS, "needed").agg(
        count("*").alias("found"), F.min("exact").alias("exact")
    )
    return match_counts.filter(col("found") == col("needed")).select(
        *_MATCH_COLUMNS, "exact"
    )


def _cell(position: Column) -> Column:
    """Bucket a position into a cell, so proximity matching is an equi-join with bounded postings per key."""
    return floor(position / _CELL_POSITIONS).cast("int")
