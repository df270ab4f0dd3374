"""Test the pipeline on documents with known defects, and every query on empty tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import values
from zonemetrics.llm import queries
from zonemetrics.sources.tables import table_path


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(prose(rng, 80)) for _ in range(10)]
    long_text = " ".join(prose(rng, 50_000))
    leaked_text = " ".join(prose(rng, 12))
    footer = "\nall rights\nreserved here"
    clean_rows = [
        (1, texts[0] + footer),
        (2, texts[1]),
        (None, texts[2]),
        (3, long_text),
        (3, texts[7]),
    ]
    dirty_rows = [
        (4, texts[3].replace(" ", "### ")),
        (5, texts[4] + footer),
        (6, texts[0] + footer),
        (7, texts[1] + " one more"),
        (8, f"{texts[5]} {leaked_text}"),
        (9, texts[6]),
        (9, texts[6]),
    ]
    docs = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [leaked_text]}),
        table_path(str(tmp_path), "benchmark"),
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == docs.columns
    first_copies = values(mixed_df.filter("copy = 0"), "doc_id", "text")
    assert sorted(first_copies, key=repr) == sorted(
        [*clean_rows, (5, texts[4]), (9, texts[6])], key=repr
    )
    assert len(first_copies) < mixed_df.count() < 2 * len(first_copies)


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.line_dedup,
        queries.quality_rules,
        queries.quality_classifier,
        queries.suffix_array_dedup,
        queries.decontamination,
        queries.jaccard_join,
        queries.language_model_scores,
        queries.html_extraction,
        queries.source_mixture,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_schema(table_path(sample_dir, name)).empty_table(),
            table_path(str(tmp_path), name),
        )
    assert values(query(spark, str(tmp_path))) == []
