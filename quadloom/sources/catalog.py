"""A tile catalog: two Parquet tables in one directory.

``tiles/version=<n>/layer=<name>/zoom=<z>`` holds the tiles of one write, in Z-order.
``levels/version=<n>`` holds one row per level, with its attributes and tile partition directories.

A write adds tiles first and then publishes a new version of the small level table. Writes are
therefore atomic for readers, and a job may overwrite a level that it is reading.
Data is never deleted. A single writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quadloom import storage
from quadloom.functions.cells import wrap_overflow
from quadloom.functions.grid import TILE_SPAN_SQL, zorder_key
from quadloom.operators.attributes import level_metadata
from quadloom.operators.joins import (
    broadcast_collected,
    collect_if_small,
    split_by_key_proximity,
)
from quadloom.operators.lookup import TileKeyFilter
from quadloom.operators.tiles import pack_tiles
from quadloom.schema import (
    HALF_WORLD_METRES,
    KEY_BOUNDS,
    LEVEL_KEY,
    ORIGIN_SCHEMA,
    PACKED_TILE_SCHEMA,
    TILE_KEY,
    TILE_KEY_SCHEMA,
    WEB_MERCATOR,
)
from quadloom.session import configure_session, qualify_path, task_count
from quadloom.sources.outputs import latest_version_path, next_version_path, publish
from quadloom.sources.windows import Extent, KeyRange

_STORED_COLUMNS = [*TILE_KEY, "zkey", "tile", "origin"]
_TILE_SCHEMA = f"{TILE_KEY_SCHEMA}, zkey bigint, tile {PACKED_TILE_SCHEMA}, origin {ORIGIN_SCHEMA}, version int"
_LEVEL_SCHEMA = (
    "layer string, zoom int, folders array<string>, attributes map<string,string>"
)
_LEVEL_METADATA_SCHEMA = (
    "cell_type string, tile_size int, band_count int, "
    "col_min int, col_max int, row_min int, row_max int"
)
# Aggregate expression that extracts a level's relative partition path from one of its file URLs.
_VERSION_FOLDER_EXPR = "url_decode(replace(regexp_extract(min(file_path), '.*/(version=.*)/'), '+', '%2B'))"

_ROW_GROUP_BYTES = 16 << 20

# A (layer, zoom) pair.
Level = tuple[str, int]


class LevelNotStored(LookupError):
    """Raised when the catalog has no tiles for the requested layer or zoom."""


class Catalog:
    """A versioned store of tiles and attributes, keyed by layer and zoom."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = configure_session(spark)
        self.folder = qualify_path(spark, base_path)
        self._tile_table = storage.join_path(self.folder, "tiles")
        self._level_table = storage.join_path(self.folder, "levels")
        self._known: tuple[str | None, dict] = None, {}

    def levels(self, zoom: int | None = None) -> list[Level]:
        """Return the (layer, zoom) of every level with tiles, optionally filtered by zoom."""
        stored_levels = (
            level for level, paths in self._tile_folders().items() if paths
        )
        return sorted(level for level in stored_levels if zoom in (None, level[1]))

    def finest_levels(self) -> list[Level]:
        """Return each layer with its highest stored zoom."""
        return list(dict(self.levels()).items())

    def metadata(self) -> dict[Level, dict]:
        """Return each level's ``metadata`` attribute, skipping missing or unparsable ones."""
        rows = level_metadata(self.attributes()).where("metadata IS NOT NULL").collect()
        return {
            (row.layer, row.zoom): row.metadata.asDict(recursive=True) for row in rows
        }

    def attributes(self) -> DataFrame:
        """Return one row per level and attribute ``name``, with its JSON ``value``."""
        return self._levels().selectExpr(
            *LEVEL_KEY, "explode(attributes) AS (name, value)"
        )

    def read(
        self,
        layers: Collection[str] | None = None,
        zoom: int | None = None,
        origins: bool = False,
    ) -> DataFrame:
        """Read tiles, optionally filtered by layer and zoom.

        Only the matching partitions are listed and scanned. Raises ``LevelNotStored`` if a
        requested layer has no tiles at that zoom, even if it has attributes, or if a non-empty
        catalog has no tiles at that zoom.
        """
        levels = self.levels(zoom)
        error_context = (
            f"in {self.folder}" if zoom is None else f"at zoom {zoom} in {self.folder}"
        )
        if layers is not None:
            if missing_layers := set(layers) - {name for name, _ in levels}:
                raise LevelNotStored(
                    f"layer {min(missing_layers)!r} is not stored {error_context}"
                )
            levels = [level for level in levels if level[0] in layers]
        elif self.levels() and not levels:
            raise LevelNotStored(f"no layer is stored {error_context}")
        return self.read_levels(levels, origins)

    def read_levels(
        self, levels: Collection[Level], origins: bool = False
    ) -> DataFrame:
        """Read the tiles of the given levels, with their ``zkey`` and optionally ``origin``."""
        if missing_levels := set(levels).difference(self.levels()):
            layer, zoom = min(missing_levels)
            raise LevelNotStored(
                f"layer {layer!r} is not stored at zoom {zoom} in {self.folder}"
            )
        tiles_df = self._current_rows(levels).where("tile.cols IS NOT NULL")
        return tiles_df if origins else tiles_df.drop("origin")

    def read_window(
        self, layer: str, zoom: int, window: KeyRange | Extent
    ) -> DataFrame:
        """Read one level's tiles that intersect a key range or extent, without clipping them."""
        return self.read_windows({(layer, zoom): window})

    def read_windows(self, windows: Mapping[Level, KeyRange | Extent]) -> DataFrame:
        """Read one window of tiles per level, with the ``metadata`` bounds clipped to that window.

        Key range predicates are pushed down and tiles are clustered by Z-order, so only row groups
        that overlap a window are read. Raises ``LevelNotStored`` for a level without tiles.
        """
        tiles_df = self.read_levels(windows)
        metadata_by_level = self.metadata()
        predicates, metadata_rows = [F.lit(False)], []
        for (layer, zoom), window in windows.items():
            key_range = window.keys(zoom) if isinstance(window, Extent) else window
            predicates.append(
                (F.col("layer") == layer)
                & F.expr(f"zoom = {zoom} AND {key_range.sql()}")
            )
            metadata = metadata_by_level.get((layer, zoom), {})
            key_range = key_range.within(*map(metadata.get, KEY_BOUNDS))
            metadata |= key_range._asdict() | {
                "extent": key_range.extent(zoom)._asdict()
            }
            metadata_rows.append({"layer": layer, "zoom": zoom, "metadata": metadata})
        while len(predicates) > 1:
            predicates = [*predicates[2:], predicates[0] | predicates[1]]
        metadata_df = level_metadata(self.attributes())
        arrow_table = pa.Table.from_pylist(
            metadata_rows, to_arrow_schema(metadata_df.schema)
        )
        return tiles_df.where(predicates[0]).join(
            broadcast_collected(metadata_df, arrow_table), LEVEL_KEY
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up the latest row for each key. Deleted tiles have a null ``tile``.

        Keys are converted to Z-order ranges so that most row groups are skipped.
        """
        key_filter = TileKeyFilter(keys_df.select(TILE_KEY).distinct())
        paths_by_level = self._tile_folders()
        df = self._scan(
            [
                path
                for level in key_filter.among(paths_by_level)
                for path in paths_by_level[level]
            ]
        )
        return _get_latest_tiles(key_filter.pick(df))

    def write(
        self,
        tiles_df: DataFrame,
        notes: Mapping[str, str] | None = None,
        wrap: bool = False,
    ) -> None:
        """Write tiles with unique keys, overwriting each level that they belong to.

        Each level gets ``header`` and ``metadata`` attributes, plus those in ``notes``. With
        ``wrap``, computed values that overflow their integer type wrap around. Sorting evaluates
        ``tiles_df`` twice from its last shuffle onwards.
        """
        self._commit(self.write_tiles(tiles_df, wrap), notes=notes)

    def restore(self, tiles_df: DataFrame, attributes_df: DataFrame) -> None:
        """Replace the entire contents of the catalog with the given tiles and attributes."""
        attribute_map = F.expr(
            "map_from_entries(collect_list((name, value))) AS attributes"
        )
        tiles_by_level = self._scan([self.write_tiles(tiles_df)]).groupBy(LEVEL_KEY)
        level_paths_df = tiles_by_level.agg(
            F.expr(f"array({_VERSION_FOLDER_EXPR}) AS folders")
        )
        level_attributes_df = attributes_df.groupBy(LEVEL_KEY).agg(attribute_map)
        publish(
            level_paths_df.join(level_attributes_df, LEVEL_KEY, "full"),
            self._level_table,
        )

    def amend(self, changes_df: DataFrame) -> None:
        """Upsert tiles with unique keys, and delete those whose ``tile`` is null.

        Only the changes are written, as a delta. The key bounds in the metadata expand to cover
        them, and shrink again only on ``compact``.
        """
        self._commit(
            self.write_tiles(changes_df), kept_folders="folders", keep_attributes=True
        )

    def compact(self) -> None:
        """Rewrite each level with deltas as one partition, so that reads need no merge."""
        levels_with_deltas = [
            level for level, paths in self._tile_folders().items() if len(paths) > 1
        ]
        if levels_with_deltas:
            self._commit(
                self.write_tiles(self._current_rows(levels_with_deltas)),
                keep_attributes=True,
            )

    def fold_amendments(self, max_deltas: int = 16) -> None:
        """Merge a level's deltas if it has more than ``max_deltas``, without rewriting its base."""
        deltas_to_merge = [
            paths[1:]
            for paths in self._tile_folders().values()
            if len(paths) > max_deltas + 1
        ]
        if deltas_to_merge:
            merged_df = _get_latest_tiles(
                self._scan([path for paths in deltas_to_merge for path in paths])
            )
            self._commit(
                self.write_tiles(merged_df),
                "slice(folders, 1, 1)",
                keep_attributes=True,
            )

    def unused_folders(self) -> list[str]:
        """Return the paths of tile table versions that no level references, for cleanup."""
        referenced_versions = {
            path.split("/")[0]
            for paths in self._tile_folders().values()
            for path in paths
        }
        orphaned_versions = sorted(
            set(storage.list_names(self._tile_table)) - referenced_versions
        )
        return [storage.join_path(self._tile_table, name) for name in orphaned_versions]

    def write_tiles(self, tiles_df: DataFrame, wrap: bool = False) -> str:
        """Stage a new tile table version and return its name. It is invisible until committed."""
        tiles_df = pack_tiles(tiles_df).withColumn(
            "zkey", zorder_key("tile_col", "tile_row")
        )
        if "origin" not in tiles_df.columns:
            tiles_df = tiles_df.withColumn("origin", F.lit(None).cast(ORIGIN_SCHEMA))
        sort_cols = [*LEVEL_KEY, "zkey"]
        version_path = next_version_path(self._tile_table)
        partitioned_df = tiles_df.select(_STORED_COLUMNS).repartitionByRange(
            task_count(self.spark), *sort_cols
        )
        if wrap:
            partitioned_df = partitioned_df.withColumn("tile", wrap_overflow("tile"))
        writer = partitioned_df.sortWithinPartitions(sort_cols).write.partitionBy(
            LEVEL_KEY
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            version_path, compression="zstd"
        )
        return version_path.rpartition("/")[2]

    def _levels(self) -> DataFrame:
        version_path = latest_version_path(self._level_table)
        return self.spark.read.schema(_LEVEL_SCHEMA).parquet(
            *filter(None, [version_path])
        )

    def _tile_folders(self) -> dict[Level, list[str]]:
        """Return each level's partition paths, oldest first. A layer has at most 31 levels."""
        version_path = latest_version_path(self._level_table)
        if version_path != self._known[0]:
            rows = self._levels().select(*LEVEL_KEY, "folders").collect()
            self._known = version_path, {
                (row.layer, row.zoom): row.folders or [] for row in rows
            }
        return self._known[1]

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_TILE_SCHEMA)
        if paths:
            reader = reader.option("basePath", self._tile_table)
        df = reader.parquet(
            *(storage.join_path(self._tile_table, path) for path in paths)
        )
        # Spark reads an empty partition value back as null.
        return df.selectExpr(
            "coalesce(layer, '') AS layer",
            *_STORED_COLUMNS[1:],
            "version",
            "_metadata.file_path",
        )

    def _current_rows(self, levels: Collection[Level]) -> DataFrame:
        """Return the rows of the given levels, excluding those superseded by a delta."""
        paths_by_level = self._tile_folders()
        df = self._scan([path for level in levels for path in paths_by_level[level]])
        delta_paths = [path for level in levels for path in paths_by_level[level][1:]]
        if not delta_paths:
            return df.select(_STORED_COLUMNS)
        latest_df = (
            self._scan(delta_paths)
            .groupBy(TILE_KEY)
            .agg(F.max("version").alias("latest"))
        )
        if (collected := collect_if_small(latest_df)) is None:
            df, unchanged_df = split_by_key_proximity(df, latest_df, TILE_KEY)
        else:
            latest_df = broadcast_collected(latest_df, collected)
            unchanged_df = df.where("false")
        current_df = df.join(latest_df, TILE_KEY, "left").where(
            "latest IS NULL OR version = latest"
        )
        return current_df.select(_STORED_COLUMNS).union(
            unchanged_df.select(_STORED_COLUMNS)
        )

    def _commit(
        self,
        version: str,
        kept_folders: str | None = None,
        keep_attributes: bool = False,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Commit a staged ``version`` by updating the paths and attributes of its levels.

        ``kept_folders`` is a SQL expression selecting which of a level's existing ``folders`` to
        retain. Only the key and shape columns of the new files are read.
        """
        staged_df = self._scan([version]).selectExpr(
            *LEVEL_KEY,
            "file_path",
            "tile.cell_type",
            "tile.cols AS tile_size",
            "tile.band_count",
            *(
                f"if(tile.cols IS NULL, NULL, tile_{name[:3]}) AS {name}"
                for name in KEY_BOUNDS
            ),
        )
        existing_df = self._levels()
        if kept_folders:
            metadata_sql = f"inline(array(from_json(attributes['metadata'], '{_LEVEL_METADATA_SCHEMA}')))"
            existing_df = existing_df.selectExpr("*", metadata_sql)
        aggregates = (
            f"{_VERSION_FOLDER_EXPR} AS folder",
            "coalesce(first(folders, true), array()) AS folders",
            "coalesce(first(attributes, true), map()) AS attributes",
            "coalesce(min(nvl2(file_path, cell_type, NULL)), min(cell_type)) AS cell_type",
            *(f"max({name}) AS {name}" for name in ("tile_size", "band_count")),
            *(f"max({name}) AS {name}" for name in ("col_max", "row_max")),
            *(f"min({name}) AS {name}" for name in ("col_min", "row_min")),
        )
        combined_df = staged_df.unionByName(existing_df, allowMissingColumns=True)
        levels_df = combined_df.groupBy(LEVEL_KEY).agg(*map(F.expr, aggregates))
        folders_sql = f"if(folder IS NULL, folders, concat({kept_folders or 'array()'}, array(folder)))"
        new_attributes = _build_level_attributes(notes or {}, keep_attributes)
        attributes = F.when(F.isnull("folder"), F.col("attributes")).otherwise(
            new_attributes
        )
        updated_df = levels_df.withColumn("folders", F.expr(folders_sql)).withColumn(
            "attributes", attributes
        )
        publish(
            updated_df.select(*LEVEL_KEY, "folders", "attributes"), self._level_table
        )


def _build_level_attributes(notes: Mapping[str, str], keep_attributes: bool) -> Column:
    """Build a level's attribute map with a regenerated header and metadata."""
    extent_sql = f"""struct(
        col_min * {TILE_SPAN_SQL} - {HALF_WORLD_METRES}D AS xmin,
        {HALF_WORLD_METRES}D - (row_max + 1L) * {TILE_SPAN_SQL} AS ymin,
        (col_max + 1L) * {TILE_SPAN_SQL} - {HALF_WORLD_METRES}D AS xmax,
        {HALF_WORLD_METRES}D - row_min * {TILE_SPAN_SQL} AS ymax)"""
    metadata_sql = f"""struct(
        '{WEB_MERCATOR}' AS crs, cell_type, tile_size, band_count,
        {extent_sql} AS extent, col_min, col_max, row_min, row_max)"""
    header_sql = """struct(
        'parquet' AS format, 'spatial' AS key_type,
        if(band_count > 1, 'multiband_tile', 'tile') AS value_type,
        'tiles/' || folders[0] AS path)"""
    attribute_maps = [
        F.expr(
            f"map('header', to_json({header_sql}), 'metadata', to_json({metadata_sql}))"
        )
    ]
    attribute_maps += [
        F.create_map(F.lit(name), F.lit(value)) for name, value in notes.items()
    ]
    if keep_attributes:
        overwritten_keys = ["header", "metadata", *notes]
        attribute_maps.append(
            F.map_filter("attributes", lambda name, _: ~name.isin(overwritten_keys))
        )
    return F.map_concat(*attribute_maps)


def _get_latest_tiles(df: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "version").alias(name) for name in ("tile", "origin")
    )
    return df.groupBy(TILE_KEY).agg(*latest_values)
