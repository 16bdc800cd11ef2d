"""Schemas and loader for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadloom import storage
from quadloom.schema import ARRAY_TILE_SCHEMA, EXTENT_SCHEMA, TILE_KEY_SCHEMA
from quadloom.session import configure_session

SCHEMAS = {
    "geotiff_files": (
        "file_id bigint, path string, layer string, modified_at timestamp_ntz, content binary"
    ),
    "raster_chunks": (
        "source_id bigint, layer string, chunk_col int, chunk_row int, x_off int, y_off int, "
        f"source_cols int, source_rows int, crs string, extent {EXTENT_SCHEMA}, nodata double, "
        f"tile {ARRAY_TILE_SCHEMA}, decoded_at timestamp_ntz"
    ),
    "layer_tiles": f"{TILE_KEY_SCHEMA}, tile {ARRAY_TILE_SCHEMA}",
    "tile_updates": (
        f"update_id bigint, {TILE_KEY_SCHEMA}, kind string, tile {ARRAY_TILE_SCHEMA}, "
        "issued_at timestamp_ntz"
    ),
    "tile_requests": (
        "request_id bigint, requested_at timestamp_ntz, viewer_id bigint, layer string, path string"
    ),
    "query_areas": f"area_id bigint, layer string, zoom int, extent {EXTENT_SCHEMA}",
    "ground_points": "point_id bigint, layer string, lon double, lat double, label string",
    "catalog_attributes": "layer string, zoom int, name string, value string",
    "layer_palettes": "layer string, value int, rgba bigint",
    "ingest_settings": (
        "layer string, nodata double, resample string, tile_size int, pyramid boolean, "
        "max_zoom int, cell_type string"
    ),
    "crs_definitions": (
        "crs string, family string, semi_major double, inverse_flattening double, lat_0 double, "
        "lon_0 double, lat_1 double, lat_2 double, scale_factor double, false_easting double, "
        "false_northing double, dx double, dy double, dz double"
    ),
}
SCHEMAS |= {
    "scene_files": SCHEMAS["geotiff_files"],
    "national_chunks": SCHEMAS["raster_chunks"],
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    location = storage.join_path(data_dir, f"{name}.parquet")
    has_wide_rows = (
        ARRAY_TILE_SCHEMA in SCHEMAS[name] or "content binary" in SCHEMAS[name]
    )
    return (
        configure_session(spark, has_wide_rows)
        .read.schema(SCHEMAS[name])
        .parquet(location)
    )
