"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "é ß 語 😀\x00 \x1c",
    "a\r\nb\n\na\r\n\n",
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "cut",
    "salt",
    "document",
    "text_hash",
    "node",
    "position",
    "paths",
    "shape",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ré vi po ñu"
) -> str:
    """Generate a text of ``num_words`` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def generate_incompressible_text(rng: random.Random, num_words: int = 30) -> str:
    """Generate a few long random words that compress poorly, so shuffling them shows up in the shuffle metrics."""
    return " ".join(rng.randbytes(500).hex() for _ in range(num_words))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow, so the data lives in the JVM and reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS`` and ``extra_columns``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "conversations", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
            )
        return connection.sql(query).to_arrow_table()
