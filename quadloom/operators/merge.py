"""Mosaic fragments into one tile per key, keeping the best-ranked value for each cell."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadloom.batches import Row, build_schema, parse_schema, map_groups, map_partitions
from quadloom.operators.joins import broadcast_collected, find_hot_keys
from quadloom.raster.fragment import Fragment, combine_fragments
from quadloom.schema import EXTENT_SCHEMA, ORIGIN_SCHEMA, PACKED_TILE_SCHEMA
from quadloom.session import materialize, task_count

CutFunction = Callable[[Row], Iterable[tuple[tuple, Fragment]]]

_GEOREFERENCE_SCHEMA = (
    f"struct<crs:string,source_cols:bigint,source_rows:bigint,extent:{EXTENT_SCHEMA}>"
)
_FRAGMENT_COLUMNS = (
    f"tile {PACKED_TILE_SCHEMA}, origin {ORIGIN_SCHEMA}, place {_GEOREFERENCE_SCHEMA}"
)
_COMBINER_BYTES = 96 << 20
_MERGE_BUFFER_BYTES = 4 << 20
_TASKS_PER_SALT = 256


def mosaic(
    df: DataFrame,
    cut_fn: CutFunction,
    keys: StructType,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Cut each row into keyed fragments and merge them into one row per key.

    The result has the ``keys`` columns, ``tile``, ``origin`` and ``place``. See
    ``cut_fragments`` and ``merge_fragments`` for the two stages.
    """
    return merge_fragments(cut_fragments(df, cut_fn, keys), keys.names, claims)


def cut_fragments(df: DataFrame, cut_fn: CutFunction, keys: StructType) -> DataFrame:
    """Apply ``cut_fn`` to each row and combine its (key, fragment) pairs on the map side.

    Each task buffers fragments in a memory-bounded LRU cache. Hot keys are not evicted, so each
    reaches the shuffle as one fragment per task, regardless of its row count.
    """

    def cut_and_combine(rows: Iterator[Row]) -> Iterator[Row]:
        buffers: OrderedDict[tuple, _FragmentBuffer] = OrderedDict()
        buffered_bytes = 0
        for row in rows:
            for key, fragment in cut_fn(row):
                buffered_bytes += buffers.setdefault(key, _FragmentBuffer()).add(
                    fragment
                )
                buffers.move_to_end(key)
                while buffered_bytes > _COMBINER_BYTES and len(buffers) > 1:
                    evicted_key, buffer = buffers.popitem(last=False)
                    buffered_bytes -= buffer.weight
                    yield dict(zip(keys.names, evicted_key)) | buffer.row()
        for key, buffer in buffers.items():
            yield dict(zip(keys.names, key)) | buffer.row()

    schema = StructType(keys.fields + parse_schema(_FRAGMENT_COLUMNS).fields)
    return map_partitions(df, cut_and_combine, schema)


def merge_fragments(
    fragments: DataFrame, keys: Sequence[str], claims: DataFrame | None = None
) -> DataFrame:
    """Merge the output of ``cut_fragments``, or earlier results of this function, by key.

    Groups are streamed, so only a few tiles are held in memory, and fragments are shuffled once.
    On a large cluster, even one fragment per task can overload the reducer for a hot key.
    ``claims`` has one row of keys per expected fragment and is used to detect hot keys without
    reading raster data. Only those keys are salted and merged in two stages. Fragments that cannot
    overlap need no ``claims``, because a key then has no more fragments than cells.
    """

    def merge_group(key: Row, rows: Iterator[Row]) -> Iterator[Row]:
        buffer = _FragmentBuffer()
        for row in rows:
            buffer.add(Fragment.restore(row["tile"], row["origin"], row.get("place")))
        yield key | buffer.row()

    schema = build_schema(fragments, keys, _FRAGMENT_COLUMNS)
    hot_keys = _find_skewed_keys(claims, keys)
    if hot_keys is None:
        return map_groups(fragments, keys, merge_group, schema)
    salt = F.expr("pmod(xxhash64(tile, origin), copies)")
    salted = fragments.join(hot_keys, list(keys), "left").withColumn("salt", salt)
    salted_keys = [*keys, "salt"]
    merged = materialize(
        map_groups(
            salted,
            salted_keys,
            merge_group,
            build_schema(salted, salted_keys, _FRAGMENT_COLUMNS),
        )
    )
    merged_hot_keys = map_groups(
        merged.filter("salt IS NOT NULL"), keys, merge_group, schema
    )
    return merged.filter("salt IS NULL").drop("salt").union(merged_hot_keys)


def merge_tiles(
    fragments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge rows into one ``tile`` per key, taking each cell from the first row with a value.

    Rows are ordered by the integer columns ``order_by``. Tiles with the same key must have the
    same dimensions.
    """

    def to_fragment(row: Row):
        rank = tuple(row[name] for name in order_by)
        yield tuple(row[name] for name in keys), Fragment(row["tile"], [rank])

    ranked = fragments.select(*keys, *order_by, "tile")
    return mosaic(ranked, to_fragment, build_schema(ranked, keys), ranked).select(
        *keys, "tile"
    )


def _find_skewed_keys(
    claims: DataFrame | None, keys: Sequence[str]
) -> DataFrame | None:
    """Return a broadcast table of hot keys and their ``copies``, or None if none need salting."""
    if (
        claims is None
        or (num_tasks := task_count(claims.sparkSession)) <= _TASKS_PER_SALT
    ):
        return None
    counts = claims.groupBy(*keys).count()
    if not len(table := find_hot_keys(counts, keys)):
        return None
    hot_keys = broadcast_collected(counts.withColumnRenamed("count", "copies"), table)
    return hot_keys.withColumn(
        "copies", F.least("copies", F.lit(-(-num_tasks // _TASKS_PER_SALT)))
    )


class _FragmentBuffer:
    """A buffer of one key's fragments, compacted whenever it exceeds a size threshold."""

    def __init__(self):
        self._fragments: list[Fragment] = []
        self.weight = 0

    def add(self, fragment: Fragment) -> int:
        """Add a fragment and return the change in the buffer's size in bytes (``weight``)."""
        previous_weight = self.weight
        self._fragments.append(fragment)
        self.weight += fragment.weight
        if self.weight > _MERGE_BUFFER_BYTES + 2 * self._fragments[0].weight:
            self._fragments = [combine_fragments(self._fragments)]
            self.weight = self._fragments[0].weight
        return self.weight - previous_weight

    def row(self) -> Row:
        merged = combine_fragments(self._fragments)
        return {"tile": merged.tile, "origin": merged.origin(), "place": merged.place}
