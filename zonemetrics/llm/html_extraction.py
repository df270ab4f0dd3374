"""Extract the main text of web pages with two-pass, rule-based block classification.

The approach follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block independently: bad if its link density is high, good if its length and stop word density
are high enough. The second pass resolves undecided blocks from their nearest classified neighbours. Only block
splitting runs in Python. Both passes are per-row column expressions, so there is no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from zonemetrics.llm.arrays import bounded_batches
from zonemetrics.llm.columns import let, positions
from zonemetrics.llm.html_blocks import split_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as by at be this are from or an not but have has they we you"
    " der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es"
    " le la les de du et un une en est que qui dans pour au aux par sur avec il ne pas ce"
    " el los las y del se por con no una su para al lo".split()
)

_BLOCKS_SCHEMA = (
    "ARRAY<STRUCT<text: STRING, link_chars: INT, home: STRING,"
    " is_heading: BOOLEAN, in_article: BOOLEAN, in_furniture: BOOLEAN>>"
)
_BATCH_BYTES = 2 * 1024 * 1024


class BlockRules(NamedTuple):
    """Thresholds for classifying a block by link density, length and stop word density."""

    max_link_density: float = 0.5
    good_link_density: float = 0.25
    good_length: int = 100
    good_stop_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    ``text`` holds the retained blocks in page order, one per line. Content marked up as a menu, header, footer,
    sidebar, notice, advert, form or comment is always dropped, as are scripts, styles and hidden elements. Malformed
    markup is parsed on a best-effort basis. A null or empty page, or one without main text, yields an empty string.
    Pages are processed independently, so ids and URLs may be null or duplicated. Long pages are not truncated,
    empty input yields empty output, and other columns are ignored.
    """
    html_df = pages.select("page_id", "url", coalesce("html", lit("")).alias("text"))
    blocks_type = DataType.fromDDL(_BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(blocks_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            blocks = pa.array(
                [split_blocks(html) for html in batch["text"].to_pylist()], arrow_type
            )
            yield batch.drop_columns("text").append_column("blocks", blocks)

    blocks_df = html_df.mapInArrow(
        parse_batches,
        StructType([*html_df.drop("text").schema, StructField("blocks", blocks_type)]),
    )
    content = F.filter("blocks", lambda block: ~block["in_furniture"])
    classified = let(
        transform(
            content,
            lambda block: block.withField("good", _classify_block(block, rules)),
        ),
        _locate_main_content,
    )
    extracted_df = blocks_df.select(
        "page_id",
        "url",
        array_join(let(classified, _resolve_block_texts), "\n").alias("text"),
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """Classify a block without context (first pass): true for good, false for bad and null for undecided."""
    length = F.length(block["text"])
    tokens = split(lower(block["text"]), "[.,;:!?]* ")
    stop_density = size(
        F.filter(tokens, lambda token: token.isin(*sorted(rules.stop_words)))
    ) / size(tokens)
    link_density = block["link_chars"] / length
    is_prose = (length >= rules.good_length) & (stop_density >= rules.good_stop_density)
    return when(link_density > rules.max_link_density, False).when(
        (link_density <= rules.good_link_density) & is_prose, True
    )


def _locate_main_content(blocks: Column) -> Column:
    """Locate the page's main content and update the block labels to match.

    If a marked-up article contains a good block, all blocks outside articles are labelled bad. If a page has no
    good blocks and no undecided blocks in an article (e.g. its language has no listed stop words), its longest
    undecided block is labelled good.
    """
    undecided_lengths = transform(
        blocks, lambda block: when(block["good"].isNull(), F.length(block["text"]))
    )
    has_content = exists(
        blocks, lambda block: coalesce(block["good"], block["in_article"])
    )
    page_stats = struct(
        exists(blocks, lambda block: block["good"] & block["in_article"]).alias(
            "has_article"
        ),
        when(~has_content, array_max(undecided_lengths)).alias("longest"),
    )

    def relabel_block(block: Column, stats: Column) -> Column:
        label = when(stats["has_article"] & ~block["in_article"], False).otherwise(
            block["good"]
        )
        return block.withField(
            "good",
            coalesce(label, when(F.length(block["text"]) == stats["longest"], True)),
        )

    return let(
        page_stats,
        lambda stats: transform(blocks, lambda block: relabel_block(block, stats)),
    )


def _resolve_block_texts(blocks: Column) -> Column:
    """Resolve the segments between classified blocks (second pass). Return each block's text, or null if dropped."""

    def resolve_segment(prev_index: Column, next_index: Column) -> Column:
        start = greatest(prev_index, lit(0))

        def get_text_if_good(block: Column) -> Column:
            inherited_label = _inherits_good(
                block, get(blocks, prev_index), get(blocks, next_index)
            )
            return when(coalesce(block["good"], inherited_label), block["text"])

        return transform(
            F.slice(blocks, start + 1, next_index - start), get_text_if_good
        )

    def resolve_segments(boundaries: Column) -> Column:
        return flatten(
            zip_with(
                array_prepend(boundaries, -1),
                array_append(boundaries, size(blocks)),
                resolve_segment,
            )
        )

    return let(
        F.filter(positions(size(blocks)), lambda i: blocks[i]["good"].isNotNull()),
        resolve_segments,
    )


def _inherits_good(block: Column, prev_block: Column, next_block: Column) -> Column:
    """Return whether an undecided block is good, given its classified neighbours (null at either end of the page).

    Inside a marked-up article one good neighbour is enough, and the article boundary counts as one. Elsewhere the
    block needs two good neighbours, a good neighbour that is its sibling or, for a heading, a good next neighbour.
    """

    def inherits_from(neighbour: Column) -> Column:
        at_boundary = ~coalesce(neighbour["in_article"], lit(False))
        is_sibling = neighbour["home"] == block["home"]
        return when(block["in_article"], neighbour["good"] | at_boundary).otherwise(
            neighbour["good"] & is_sibling
        )

    return (
        inherits_from(prev_block)
        | inherits_from(next_block)
        | (next_block["good"] & (prev_block["good"] | block["is_heading"]))
    )
