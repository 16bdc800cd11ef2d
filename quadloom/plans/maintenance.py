"""Jobs that populate a catalog and update it incrementally, writing only the changed tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.merge import merge_fragments
from quadloom.operators.pyramid import get_ancestor_keys, build_pyramid, get_child_keys
from quadloom.operators.tiles import (
    band_count,
    deduplicate_tiles,
    get_rejected_rows,
    filter_valid_tiles,
    tile_rejection_reason,
    drop_empty_tiles,
)
from quadloom.operators.tiling import tile_to_layout
from quadloom.operators.updates import (
    get_rejected_updates,
    updates_to_fragments,
    filter_valid_updates,
)
from quadloom.schema import ORIGIN_SCHEMA, TILE_KEY
from quadloom.session import materialize_durable, materialize, temporary_tables
from quadloom.sources.catalog import Catalog
from quadloom.sources.outputs import publish

_FIRST_RANK, _LAST_RANK = -(2**63), 2**63 - 1


def store_layers(catalog: Catalog, tiles: DataFrame) -> None:
    """Validate, deduplicate and write a tile table, quarantining invalid rows in ``damaged_tiles``."""
    rejected = get_rejected_rows(tiles, tile_rejection_reason(tiles), TILE_KEY)
    publish(rejected, storage.join_path(catalog.folder, "damaged_tiles"))
    catalog.write(deduplicate_tiles(filter_valid_tiles(tiles)))


def store_pyramid(catalog: Catalog, base: DataFrame, method: str = "bilinear") -> None:
    """Write each layer's base level together with all lower zoom levels."""
    with temporary_tables(catalog.spark):
        base = materialize(deduplicate_tiles(base.select(*TILE_KEY, "tile")))
        catalog.write(base.unionByName(build_pyramid(base, method=method)))


def merge_with_stored(catalog: Catalog, fragments: DataFrame) -> DataFrame:
    """Merge the fragments for each key with its stored tile and return the resulting tiles.

    A tile stored without an ``origin`` has lower priority than any fragment. ``fragments`` is read
    several times, so pass a materialized DataFrame.
    """
    origin = F.coalesce("origin", _origin_with_rank(_LAST_RANK))
    stored = catalog.fetch(fragments).withColumn("origin", origin)
    combined = fragments.unionByName(stored, allowMissingColumns=True)
    return merge_fragments(combined, TILE_KEY, claims=fragments)


def compute_updated_tiles(catalog: Catalog, updates: DataFrame) -> DataFrame:
    """Return the resulting tile for each key in ``updates``, which must already be validated."""
    return merge_with_stored(catalog, materialize(updates_to_fragments(updates)))


def apply_updates(catalog: Catalog, updates: DataFrame) -> None:
    """Apply a change feed of puts, patches and deletes; invalid rows go to ``rejected_updates``.

    Replaying a feed, or applying it in several batches in any order, produces the same cells.
    """
    updates = _validate_updates(catalog, updates)
    with temporary_tables(catalog.spark):
        catalog.amend(compute_updated_tiles(catalog, updates))


def refresh_pyramid(
    catalog: Catalog, updates: DataFrame, zoom: int, method: str = "bilinear"
) -> DataFrame:
    """Apply the valid updates at a pyramid's maximum ``zoom`` and rebuild only their ancestor tiles.

    Ancestors are rebuilt from the changed tiles and their unchanged siblings at every level. An
    ancestor with no remaining children is deleted. Returns the ancestor keys of the updated tiles.
    """
    updates = _validate_updates(catalog, updates.filter(F.col("zoom") == zoom))
    stale_keys = materialize(get_ancestor_keys(updates))
    with temporary_tables(catalog.spark):
        changed = materialize(compute_updated_tiles(catalog, updates).drop("place"))
        affected_keys = stale_keys.union(changed.select(TILE_KEY))
        siblings = catalog.fetch(
            get_child_keys(stale_keys).join(affected_keys, TILE_KEY, "left_anti")
        )
        source_tiles = changed.unionByName(materialize(siblings)).filter(
            "tile.cols IS NOT NULL"
        )
        rebuilt = build_pyramid(source_tiles, method=method)
        deleted_keys = stale_keys.join(rebuilt.select(TILE_KEY), TILE_KEY, "left_anti")
        ancestors = rebuilt.unionByName(deleted_keys, allowMissingColumns=True)
        catalog.amend(changed.unionByName(ancestors, allowMissingColumns=True))
    return stale_keys


def append_imagery(catalog: Catalog, chunks: DataFrame) -> DataFrame:
    """Upsert chunks into each layer's highest stored zoom level, overwriting existing values.

    Only valid Web Mercator chunks that match the level's cell type and band count are used. Returns
    the keys that received a value, with ``change`` set to ``inserted`` or ``updated``.
    """
    level_expr = (
        "struct(zoom, tile.cols AS tile_size, tile.cell_type, tile.band_count) AS level"
    )
    finest_levels = (
        catalog.read_levels(catalog.finest_levels())
        .selectExpr("layer", level_expr)
        .distinct()
    )
    bands_match = band_count(chunks) == F.col("level.band_count")
    compatible_tile = F.when(
        F.expr("tile.cell_type = level.cell_type") & bands_match, F.col("tile")
    )
    matched = chunks.join(broadcast_if_small(finest_levels), "layer").withColumn(
        "tile", compatible_tile
    )
    with temporary_tables(catalog.spark):
        tiles = tile_to_layout(matched, "level.zoom", "level.tile_size")
        incoming = materialize(drop_empty_tiles(tiles))
        stored = catalog.fetch(incoming).filter("tile IS NOT NULL")
        ranked_incoming = incoming.withColumn("origin", _origin_with_rank(_FIRST_RANK))
        ranked_stored = stored.withColumn("origin", _origin_with_rank(_LAST_RANK))
        catalog.amend(
            merge_fragments(ranked_incoming.unionByName(ranked_stored), TILE_KEY).drop(
                "origin"
            )
        )
        updated_keys = stored.select(*TILE_KEY, F.lit("updated").alias("change"))
        changes = incoming.select(TILE_KEY).join(updated_keys, TILE_KEY, "left")
        return materialize_durable(changes.fillna({"change": "inserted"}))


def _validate_updates(catalog: Catalog, updates: DataFrame) -> DataFrame:
    publish(
        get_rejected_updates(updates),
        storage.join_path(catalog.folder, "rejected_updates"),
    )
    return filter_valid_updates(updates)


def _origin_with_rank(rank: int) -> Column:
    return F.expr(f"cast((array(array({rank}L)), NULL, NULL) AS {ORIGIN_SCHEMA})")
