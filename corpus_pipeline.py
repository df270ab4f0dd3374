"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages process the full text, return no rows for empty input and pass through every column regardless of its
name. The final stage adds a ``copy`` column.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.llm.decontamination import keep_uncontaminated
from zonemetrics.llm.jaccard_join import deduplicate_similar_documents
from zonemetrics.llm.line_dedup import keep_first_line_runs
from zonemetrics.llm.mixing import mix_sources
from zonemetrics.llm.quality_rules import filter_by_quality_rules
from zonemetrics.llm.queries import read_corpus_table
from zonemetrics.llm.scratch import Scratch
from zonemetrics.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    return filter_by_quality_rules(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line or run of lines, and drop documents that become empty.

    Null IDs sort last, ties on ID are broken by hash, and duplicate rows get the same result. Null and empty texts
    pass through unchanged.
    """
    return keep_first_line_runs(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Null IDs sort last, ties on ID are broken by hash, and duplicate rows are reduced to one. Texts without words are
    always kept.
    """
    return deduplicate_similar_documents(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Matching uses only the text, so IDs may be null or non-unique and duplicate rows get the same result. Null and
    empty texts are kept.
    """
    return keep_uncontaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight.

    The null source sorts last, texts without words have size 0, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
