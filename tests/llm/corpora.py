"""Synthetic test documents and helpers for comparing results."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.llm.statements import statement

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = tuple(
    "score key document carried block node word count kept label token_ids row".split()
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of random pseudo-words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


LONG_TEXT = generate_text(170_000, seed=0)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(40, seed=4)),
    (4, generate_text(40, seed=4)),
    (5, generate_text(40, seed=4)),
    (5, generate_text(30, seed=5)),
    (None, generate_text(40, seed=4)),
    (None, None),
    (6, "12 345 !!! \x00"),
    (7, "Ünïcödé ΣΟΦΟΣ 漢字かな 🙂 é"),
    (-8, "x" * 20_000),
    (1 << 40, LONG_TEXT),
]
EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition DataFrame from (doc_id, text) rows and add `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(2)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def count_doc_ids(rows: Iterable) -> Counter:
    """Count the occurrences of each `doc_id`."""
    return Counter(row.doc_id for row in rows)


def run_reference_query(corpus_dir: str, query_name: str) -> Counter:
    """Run a query's reference SQL in DuckDB and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return Counter(connection.execute(statement(query_name)).fetchall())


def column_by_id(corpus_dir: str, table: str, column: str) -> dict:
    """Map each `doc_id` in a sample table to its value in `column`."""
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
    }


def held_out_accuracy(rows: Iterable, labels: dict, prediction_col: str) -> float:
    """Return the fraction of labelled held-out rows whose prediction matches the label."""
    return mean(
        row[prediction_col] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    )


def copy_with_altered_held_out_labels(
    corpus_dir: str,
    output_dir,
    target_table: str,
    num_folds: int,
    held_out_fold: int,
    **overrides,
) -> str:
    """Copy the sample documents and labels, applying `overrides` to the held-out rows of `target_table`."""
    for name in ("documents", "labels"):
        table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        updated_rows = [
            (
                row | overrides
                if name == target_table
                and zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
                else row
            )
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(updated_rows, table.schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
