"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key salt hashed block words count counts label node size shard epoch draw seed rule host "
    "canonical listed verdict score n_words n_tokens kept spans part formatted target weight"
).split()


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    schema = DataType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b c": F.create_map(F.lit(1), F.lit(2))})


def read_rows(data_dir, table, *columns):
    values = (
        pq.read_table(Path(data_dir, f"{table}.parquet"))
        .select(columns)
        .to_pydict()
        .values()
    )
    return list(zip(*values))


def run_sql(statement, data_dir, table):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows):
    return Counter(map(tuple, rows))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate ``num_words`` synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text, positions, prefix="changed"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with nulls, blanks, duplicates, reused IDs, unusual characters and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, " ONE\n"),
        (
            905,
            "no\u00a0break\u2028line\x1c\x85 e\u0301 \u0301 İSTANBUL ΟΔΟΣ 😀😀 日本語 \x00 it's 1234",
        ),
        (906, "a line\n\na line\n \n \na line\r\na line"),
        (907, generate_text("long", 40_000)),
        (908, "x" * 300_000),
        (909, "la " * 5_000 + " " * 200_000 + "end"),
        *[(910, generate_text("repeated", 60))] * 3,
        (911, generate_text("first", 60)),
        (911, generate_text("second", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-(2**63), "the smallest id"),
    ]
