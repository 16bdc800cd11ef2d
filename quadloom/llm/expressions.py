"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a document join key that works even if ids are null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark's subexpression elimination does not extend into lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending one element at a time would copy the whole result on every step. Summing in chunks of
    about sqrt(n) elements keeps the cost reasonable for arrays of a hundred thousand numbers.
    """

    def prefix_sums(values: Column, start: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + value))

        return F.aggregate(values, F.array(start).cast("array<bigint>"), append_sum)

    def split_into_chunks(values: Column) -> Column:
        chunk_size = (F.floor(F.sqrt(F.size(values))) + 1).cast("int")
        starts = F.sequence(F.lit(1), F.size(values) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(values, start, chunk_size))

    def combine_chunks(chunks: Column) -> Column:
        def scan_chunks(offsets: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, i: F.slice(
                    prefix_sums(chunk, offsets[i]), 2, F.size(chunk)
                ),
            )

        chunk_totals = F.transform(chunks, lambda chunk: array_sum(chunk))
        return F.flatten(let(prefix_sums(chunk_totals, F.lit(0)), scan_chunks))

    return let(let(numbers, split_into_chunks), combine_chunks)
