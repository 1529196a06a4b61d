"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  the DOG's\n\nbone, we'll see!  ",
    "naïve café ΟΔΟΣ İstanbul 漢字 😀 a b c \x1c\x85",
    "a<|endoftext|>b <|startoftext|> <|endoftext",
    "12345 67 \x00 !!!???",
    "a" * 3000,
    "same words again",
    "same words again",
]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept group row tile count bucket n_words start offset peers _salt".split()
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tus va po ne di sor"
) -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame with three partitions. Rows may omit trailing columns."""
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``lang``, ``source`` and `CONFLICTING_COLUMNS`."""
    schema = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
    }
    return with_conflicting_columns(table(spark, rows, schema))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering `EDGE_CASE_TEXTS`, a very long text, a duplicate and a null ID."""
    long_text = generate_text(1, 30_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, long_text),
        (77, "twice"),
        (77, "twice"),
        (None, "no id"),
    ]


def get_reference_token_ids(tokenizer_file: str, text: str | None) -> list[int]:
    return library(tokenizer_file).encode(text or "", add_special_tokens=False).ids


@cache
def library(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def collect_sql_rows(query: str, folder: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``folder`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder, f"{table_name}.parquet"))).create_view(
            table_name
        )
        return sorted(connection.sql(query).fetchall())
