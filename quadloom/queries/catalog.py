"""Queries that write, read, update and audit the tile catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadloom import storage
from quadloom.operators import attributes, audit, lookup, pyramid
from quadloom.operators.tiles import (
    checksum_bands,
    deduplicate_tiles,
    explode_cells,
    pack_tiles,
)
from quadloom.operators.updates import count_updates, filter_valid_updates
from quadloom.plans import maintenance
from quadloom.plans.serving import preview_level
from quadloom.queries.inputs import load_tiles, resolve_output_folder
from quadloom.schema import KEY_BOUNDS, LEVEL_KEY, TILE_KEY
from quadloom.session import materialize, temporary_tables
from quadloom.sources.catalog import Catalog
from quadloom.sources.tables import load_table
from quadloom.sources.windows import KeyRange

_CHECKSUM_COLUMNS = ("n", "total", "weighted")


def copy_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> Catalog:
    """Create a catalog from the valid, deduplicated tiles in ``layer_tiles``."""
    catalog = Catalog(spark, resolve_output_folder(spark, output, "catalog"))
    catalog.write(deduplicate_tiles(load_tiles(spark, tables)))
    return catalog


def write_layer_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all tiles, rewrite the zoom-14 levels, and return checksums of the stored tiles."""
    catalog = Catalog(spark, resolve_output_folder(spark, output, "catalog"))
    maintenance.store_layers(catalog, load_table(spark, tables, "layer_tiles"))
    catalog.write(deduplicate_tiles(load_tiles(spark, tables).filter("zoom = 14")))
    checksums = checksum_bands(
        catalog.read(), *TILE_KEY, "zkey", "tile.cell_type", "tile.cols"
    )
    return checksums.selectExpr(
        *TILE_KEY, "band", "zkey", "cell_type", "cols AS tile_size", *_CHECKSUM_COLUMNS
    )


def catalog_read_preview(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write tiles and attributes, reopen the catalog, and preview each layer at zoom 14."""
    folder = resolve_output_folder(spark, output, "catalog")
    catalog_attributes = load_table(spark, tables, "catalog_attributes")
    Catalog(spark, folder).restore(
        deduplicate_tiles(load_tiles(spark, tables)), catalog_attributes
    )
    catalog = Catalog(spark, folder)
    layers = [layer for layer, _ in catalog.levels(zoom=14)]
    return preview_level(
        catalog, 14, storage.join_path(folder, "previews"), layers
    ).selectExpr(
        "layer",
        "header.key_type",
        "header.value_type",
        "concat_ws(',', names) AS attribute_names",
        "tiles",
        "tile_col",
        "tile_row",
        "path",
        "color_sum",
        "color_weighted AS weighted",
    )


def read_catalog_window(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all tiles, reopen the catalog, and read back the central window of each level.

    The window excludes a quarter of the level's columns and rows on each side.
    """
    catalog = Catalog(spark, copy_catalog(spark, tables, output).folder)
    windows = {}
    for level, metadata in catalog.metadata().items():
        west, east, north, south = (metadata[name] for name in KEY_BOUNDS)
        col_margin = (east - west + 1) // 4
        row_margin = (south - north + 1) // 4
        windows[level] = KeyRange(
            west + col_margin, east - col_margin, north + row_margin, south - row_margin
        )
    checksums = checksum_bands(catalog.read_windows(windows), *TILE_KEY, "metadata.*")
    return checksums.selectExpr(
        *TILE_KEY, "band", *(f"int({name})" for name in KEY_BOUNDS), *_CHECKSUM_COLUMNS
    )


def read_layer_level(
    spark: SparkSession, tables: str, layers: list[str] | None = None, zoom: int = 14
) -> DataFrame:
    """Return checksums and declared metadata at one zoom for ``layers`` (default: all layers)."""
    catalog_attributes = load_table(spark, tables, "catalog_attributes")
    level_tiles = attributes.select_level(
        load_tiles(spark, tables), catalog_attributes, zoom, layers
    )
    metadata_cols = "metadata.crs", "metadata.cell_type", "metadata.tile_size"
    checksums = checksum_bands(level_tiles, *TILE_KEY, *metadata_cols).dropDuplicates(
        [*TILE_KEY, "band"]
    )
    declared_cols = "cell_type AS declared_cell_type", "tile_size AS declared_tile_size"
    return checksums.selectExpr(
        "layer",
        "tile_col",
        "tile_row",
        "band",
        "crs",
        *declared_cols,
        *_CHECKSUM_COLUMNS,
    )


def lookup_tile(
    spark: SparkSession,
    tables: str,
    *,
    layer: str = "basemap_rgb",
    zoom: int = 15,
    col: int = 18310,
    row: int = 11204,
) -> DataFrame:
    """Look up a stored tile by key and explode it into its cells."""
    tile = lookup.lookup_tile(
        load_tiles(spark, tables), layer=layer, zoom=zoom, col=col, row=row
    )
    return explode_cells(tile)


def first_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each level's first tile key in Z-order and its tile count."""
    return lookup.first_key_per_level(load_tiles(spark, tables))


def layer_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the format, key type, value type and location from each level's header."""
    headers = attributes.level_headers(load_table(spark, tables, "catalog_attributes"))
    return headers.select(*LEVEL_KEY, "status", "header.*")


def layer_attribute_list(spark: SparkSession, tables: str) -> DataFrame:
    """List the attributes of each level, ordered by name."""
    return attributes.list_attributes(load_table(spark, tables, "catalog_attributes"))


def audit_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Report mismatches between each level's attributes and its tiles."""
    catalog_attributes = load_table(spark, tables, "catalog_attributes")
    return audit.audit_catalog(
        load_table(spark, tables, "layer_tiles"), catalog_attributes
    )


def build_pyramid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and write every zoom below each layer's finest level, and return tile checksums."""
    catalog = Catalog(spark, resolve_output_folder(spark, output, "catalog"))
    with temporary_tables(spark):
        finest_tiles = materialize(
            pack_tiles(pyramid.finest_levels(load_tiles(spark, tables)))
        )
        catalog.write(pyramid.build_pyramid(finest_tiles))
    return checksum_bands(catalog.read(), *TILE_KEY)


def upsert_tile_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to a copy of the catalog, and report all resulting tiles."""
    catalog = copy_catalog(spark, tables, output)
    updates = load_table(spark, tables, "tile_updates")
    maintenance.apply_updates(catalog, updates)
    checksums = checksum_bands(catalog.read(), *TILE_KEY)
    with_counts = checksums.join(
        count_updates(filter_valid_updates(updates)), TILE_KEY, "left"
    )
    return with_counts.selectExpr(
        *TILE_KEY, "band", "coalesce(updates, 0) AS updates", *_CHECKSUM_COLUMNS
    )


def refresh_pyramid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pyramid built from zoom 15, apply zoom-15 updates, and report the rebuilt tiles."""
    catalog = Catalog(spark, resolve_output_folder(spark, output, "catalog"))
    maintenance.store_pyramid(catalog, load_tiles(spark, tables).filter("zoom = 15"))
    rebuilt_keys = maintenance.refresh_pyramid(
        catalog, load_table(spark, tables, "tile_updates"), 15
    )
    return checksum_bands(catalog.fetch(rebuilt_keys), *TILE_KEY)


def append_imagery_to_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the chunks into a copy of the catalog, and report each layer's finest level."""
    catalog = copy_catalog(spark, tables, output)
    changes = maintenance.append_imagery(
        catalog, load_table(spark, tables, "raster_chunks")
    )
    checksums = checksum_bands(catalog.read_levels(catalog.finest_levels()), *TILE_KEY)
    with_changes = checksums.join(changes, TILE_KEY, "left")
    return with_changes.selectExpr(
        *TILE_KEY, "band", "coalesce(change, 'kept') AS change", *_CHECKSUM_COLUMNS
    )
