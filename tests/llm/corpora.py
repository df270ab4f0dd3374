"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import run_sql
from zonemetrics.llm.queries import sql_statement

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus two that need special quoting.
CONFLICTING_COLUMNS = "row id fingerprint shard copies copy size kept n_words runs spans rank term score tokens a.b x`y".split()

EDGE_CASE_ROWS = [
    (None, None),
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "Ünï ÉCOLE İ x y \x00 \x1c 😀"),
    (903, "Ünï ÉCOLE İ x y \x00 \x1c 😀"),
    (-5, "one"),
]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting: bool = True
) -> DataFrame:
    """Create a DataFrame from rows of doc_id, text and optionally lang, source and n_chars.

    By default, also add ``CONFLICTING_COLUMNS``, which must not affect any operator's result.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_cols = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if add_conflicting
    }
    return spark.createDataFrame(
        pa.table({**dict(zip(SCHEMA.names, table.columns)), **extra_cols})
    ).repartition(3)


def prose(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words that resemble natural text and rarely repeat."""
    return [
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_overlapping_docs(
    seed: int, n_docs: int, passage_words: int
) -> list[tuple]:
    """Generate documents from a few shared passages, including duplicates, edits, and tied and null IDs."""
    rng = random.Random(seed)
    passages = [prose(rng, passage_words) for _ in range(6)] + [
        ["la"] * passage_words,
        ["a", "b"] * passage_words,
    ]
    rows = []
    for i in range(n_docs):
        words = []
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, rng.randrange(passage_words)])
            words += prose(rng, rng.randint(0, 2)) + rng.choice(passages)[offset:]
        text = "".join(word + rng.choice([" "] * 30 + ["\n", "\t "]) for word in words)
        rows.append(
            (
                rng.choice([i] * 8 + [7, None]),
                rng.choice(rows)[1] if i % 9 == 8 else text,
            )
        )
    return rows + rows[:2] + EDGE_CASE_ROWS


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def runs(flags: list[bool]) -> list[dict]:
    """Return the start and exclusive end of each maximal run of true flags."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert sorted(
        (tuple(row.values()) for row in actual.toArrow().to_pylist()), key=repr
    ) == sorted(expected, key=repr)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return run_sql(sql_statement(query_name), data_dir, ("documents", "benchmark"))
