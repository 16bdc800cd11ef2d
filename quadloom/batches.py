"""Running NumPy code on tiles inside Spark, over Arrow batches.

Functions here see tile columns as ``Tile`` objects and return ``Tile`` objects, which leave the
task packed. Python loops over tiles only; cells are always handled as arrays.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from quadloom.raster.tile import Tile, mask_missing
from quadloom.session import configure_session, repartition_by_keys

Row = dict
_OUTPUT_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 1024
_TILE_FIELDS = ("cols", "rows", "cell_type")


def tile_udf(function: Callable, return_type: str, *columns: str | Column) -> Column:
    """``function`` applied to each row's values of ``columns``; null if the first is null.

    Spark evaluates nested calls with a single argument in one pass through Python, and can still
    prune columns and push filters past them.
    """
    configure_session(SparkSession.active())
    spark_type = _parse_type(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*arrays):
        settle_worker()
        rows = zip(*map(_python_values, arrays))
        results = (None if values[0] is None else function(*values) for values in rows)
        return pa.array([_to_arrow_value(result) for result in results], arrow_type)

    evaluate.__name__ = getattr(function, "__name__", "tile_udf")
    return F.arrow_udf(evaluate, spark_type)(*columns)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[Row]], Iterable[Row]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows, as dicts, through ``function``.

    Output leaves in batches of about a megabyte, however much one input row expands. Entries that
    ``schema`` lacks are ignored, and absent ones are null.
    """
    configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    names = schema.names

    def evaluate(batches):
        settle_worker()
        pending, size = [], 0
        for row in function(chain.from_iterable(map(_python_rows, batches))):
            pending.append({name: _to_arrow_value(row.get(name)) for name in names})
            size += _ROW_OVERHEAD_BYTES + _payload_bytes(pending[-1])
            if size >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    evaluate.__name__ = getattr(function, "__name__", "map_partitions")
    return df.mapInArrow(evaluate, schema)


def flat_map(
    df: DataFrame, function: Callable[[Row], Iterable[Row]], schema: StructType
) -> DataFrame:
    """Replace each row by the rows that ``function`` yields for it."""

    def expand(rows):
        return chain.from_iterable(map(function, rows))

    expand.__name__ = getattr(function, "__name__", "flat_map")
    return map_partitions(df, expand, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[Row, Iterator[Row]], Iterable[Row]],
    schema: StructType,
) -> DataFrame:
    """Shuffle by ``keys`` and stream each group's key and rows through ``function``.

    Unlike ``applyInArrow`` this never holds a group in memory, and small groups share batches.
    """

    def per_group(rows):
        for key, group in groupby(rows, lambda row: [row[name] for name in keys]):
            yield from function(dict(zip(keys, key)), group)

    per_group.__name__ = getattr(function, "__name__", "map_groups")
    return map_partitions(
        repartition_by_keys(df, *keys).sortWithinPartitions(*keys), per_group, schema
    )


def build_schema(
    df: DataFrame, names: Iterable[str], added: str | None = None
) -> StructType:
    """A schema of the named columns of ``df`` and of those that the DDL ``added`` declares."""
    kept = StructType([df.schema[name] for name in names]).toNullable()
    return StructType(kept.fields + (parse_schema(added).fields if added else []))


def parse_schema(columns: str) -> StructType:
    """The schema that a DDL column list declares."""
    return _parse_type(columns)


def is_packed(df: DataFrame, column: str = "tile") -> bool:
    return "cells" in df.schema[column].dataType.names


@cache
def settle_worker() -> None:
    """Two one-time steps that spare a reused Python worker needless memory management."""
    # Spark collects garbage after every task; skipping the loaded modules saves some 40 ms each.
    gc.freeze()
    # After freeing one large block, glibc reuses tile-sized arrays instead of remapping them.
    # Page faults otherwise take up to half the time of interpolating or encoding a tile.
    np.empty(30 << 20, np.uint8)


@cache
def _parse_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


def _python_rows(batch: pa.RecordBatch) -> Iterator[Row]:
    names = batch.schema.names
    return (
        dict(zip(names, values)) for values in zip(*map(_python_values, batch.columns))
    )


def _python_values(array: pa.Array) -> Iterable:
    """Like ``to_pylist`` but several times faster, with tiles decoded one at a time."""
    kind = array.type
    if pa.types.is_struct(kind):
        names = kind.names
        if {*_TILE_FIELDS, "bands"} <= set(names):
            return _decode_array_tiles(array, "nodata" in names)
        records = zip(
            _python_values(array.is_valid()), *map(_python_values, array.flatten())
        )
        structs = (
            dict(zip(names, values)) if valid else None for valid, *values in records
        )
        if {*_TILE_FIELDS, "cells"} <= set(names):
            return (fields and Tile.unpack(**fields) for fields in structs)
        return structs
    if pa.types.is_list(kind) and pa.types.is_primitive(kind.value_type):
        return (
            item.values.to_numpy(False) if item.is_valid else None for item in array
        )
    if pa.types.is_nested(kind) or pa.types.is_temporal(kind) or array.null_count:
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False).tolist()


def _decode_array_tiles(
    array: pa.StructArray, has_nodata: bool
) -> Iterator[Tile | None]:
    """Tiles in array form, None where the cells do not fill the declared size."""
    fields = dict(zip(array.type.names, array.flatten()))
    bands = fields["bands"]
    first_band = bands.offsets.to_pylist()
    first_cell = (
        bands.values.offsets.to_numpy() if len(bands.values) else np.zeros(1, int)
    )
    samples = bands.values.values.to_numpy(zero_copy_only=False)
    nodata = fields["nodata"].to_pylist() if has_nodata else [None] * len(array)
    headers = zip(*(fields[name].to_pylist() for name in ("cols", "rows", "cell_type")))
    for index, (cols, rows, cell_type) in enumerate(headers):
        edges = first_cell[first_band[index] : first_band[index + 1] + 1].tolist()
        sizes = {end - start for start, end in zip(edges, edges[1:])}
        if min(cols or 0, rows or 0) > 0 and sizes == {cols * rows}:
            cells = mask_missing(samples[edges[0] : edges[-1]], nodata[index])
            yield Tile(cols, rows, cell_type, cells.reshape(-1, rows, cols))
        else:
            yield None


def _to_arrow_value(value):
    if isinstance(value, Tile):
        return value.pack()
    if isinstance(value, dict):
        return {name: _to_arrow_value(field) for name, field in value.items()}
    return value


def _payload_bytes(value) -> int:
    if isinstance(value, (bytes, str)):
        return len(value)
    if isinstance(value, dict):
        return sum(map(_payload_bytes, value.values()))
    if isinstance(value, list):
        return len(value) * (8 + _payload_bytes(value[0])) if value else 0
    return getattr(value, "nbytes", 0)
