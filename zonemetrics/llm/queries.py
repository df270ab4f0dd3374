"""Predefined queries: each runs one operator with its production settings on a directory of corpus tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, size

from zonemetrics.llm.columns import assign_fold, words
from zonemetrics.llm.decontamination import find_contamination
from zonemetrics.llm.html_extraction import extract_main_text
from zonemetrics.llm.jaccard_join import find_similar_documents
from zonemetrics.llm.language_model import fit_language_model, score_with_language_model
from zonemetrics.llm.line_dedup import remove_repeated_lines
from zonemetrics.llm.mixing import plan_mixture
from zonemetrics.llm.quality_classifier import fit_classifier, score_documents
from zonemetrics.llm.quality_rules import evaluate_quality
from zonemetrics.llm.substring_dedup import remove_repeated_passages
from zonemetrics.llm.suffix_dedup import remove_repeated_bytes
from zonemetrics.sources.tables import table_path

QUALITY_SCORE_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def sql_statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines; return each document's remaining text and removal statistics."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, data_dir))
    n_runs = size("runs").cast("long").alias("n_runs")
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", n_runs, "longest_repeat", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.withColumn("broken_rules", concat_ws(",", "broken_rules"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, holding out the labels of a fifth of the documents, and score every document."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = assign_fold(5) == 0
    weights = fit_classifier(
        docs, labels.filter(~held_out).select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_documents(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once; return byte counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_corpus_table(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a summary of the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at a Jaccard similarity threshold of 0.75."""
    return find_similar_documents(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model, holding out a seventh of the corpus, and return each document's log10 probability."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(7) == 2
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.total_tokens).cast("long").alias("train_tokens")
    return score_with_language_model(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a mixture 1.5 times the size of the corpus."""
    return plan_mixture(read_corpus_table(spark, data_dir))
