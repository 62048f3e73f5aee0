"""Small test corpora. All text is synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "doc_key",
    "text_key",
    "language",
    "words",
    "lines",
    "keep",
    "spans",
    "node",
    "seed",
    "start",
]

_SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "es",
    "of",
    "or",
    "é",
    "ß",
]
_RNG = Random(0)
_VOCABULARY = list(
    dict.fromkeys(
        "".join(_RNG.choices(_SYLLABLES, k=_RNG.randint(1, 4))) for _ in range(5000)
    )
)
_WEIGHTS = [1 / (rank + 20) for rank in range(len(_VOCABULARY))]


def generate_words(seed: object, n_words: int) -> list[str]:
    return Random(repr(seed)).choices(_VOCABULARY, _WEIGHTS, k=n_words)


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words: list[str], seed: object, n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, insertions or deletions."""
    rng, edited = Random(repr(seed)), list(words)
    for i in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + n_deleted] = generate_words((seed, i), n_inserted)
    return edited


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, unusual and very long text, null IDs, an exact duplicate and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c\n"),
        (9004, "İ ΟΔΟΣ K 😀 x y\x00z\x1f\x85"),
        (9005, generate_text("long", 60_000)),
        (9006, "q" * 100_000),
        (None, generate_text("nameless", 80)),
        (None, None),
        (9007, generate_text("twice", 80)),
        (9007, generate_text("twice", 80)),
        (9008, generate_text("one", 80)),
        (9008, generate_text("other", 80)),
        (-(2**62), "word"),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a DataFrame from (id, text[, language]) rows, with extra columns to expose name collisions."""
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_same_rows(result_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    actual, expected = (
        Counter(repr(tuple(row)) for row in rows)
        for rows in (result_df.collect(), expected_rows)
    )
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def fetch_sql_rows(data_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).fetchall()
