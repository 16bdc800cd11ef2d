"""Parse the map server's request log and compute demand metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.functions.grid import in_grid, key_to_extent, within_bounds, zoom_layout
from quadloom.operators.joins import broadcast_if_small
from quadloom.schema import KEY_BOUNDS, LEVEL_KEY, MAX_ZOOM, TILE_KEY

# The server's two routes. A tile path holds zoom, row and column, followed by any suffix.
_NUMBER_PATTERN = "0*[0-9]{1,10}"
_TILE_ROUTE = f"^/tms/({_NUMBER_PATTERN}/{_NUMBER_PATTERN}/{_NUMBER_PATTERN})(?![0-9])"
_LAYOUT_ROUTE = "/tilelayout"


def parse_requests(log: DataFrame) -> DataFrame:
    """Add ``status`` and, for tile requests, ``zoom``, ``tile_row`` and ``tile_col``.

    The status is ``valid``, ``bad_zoom``, ``layout`` or ``unmatched``. Paths with numbers that
    overflow an INT are unmatched. Supports both batch and streaming DataFrames.
    """
    key_path_sql = f"nullif(regexp_extract(path, '{_TILE_ROUTE}'), '')"
    numbers_sql = f"cast(split({key_path_sql}, '/') AS array<bigint>)"
    is_match_sql = f"array_max(numbers) < {2**31}"
    status_sql = f"""CASE WHEN {is_match_sql} THEN if(numbers[0] <= {MAX_ZOOM}, 'valid', 'bad_zoom')
                      WHEN path = '{_LAYOUT_ROUTE}' THEN 'layout' ELSE 'unmatched' END AS status"""
    key_exprs = (
        f"if({is_match_sql}, int(numbers[{index}]), NULL) AS {name}"
        for index, name in enumerate(["zoom", "tile_row", "tile_col"])
    )
    # Wrap the regex in explode() so it runs once per row, not once per downstream filter predicate.
    return log.selectExpr("*", f"explode(array({numbers_sql})) AS numbers").selectExpr(
        "* EXCEPT (numbers)", status_sql, *key_exprs
    )


def parse_valid_requests(log: DataFrame) -> DataFrame:
    """Parse the log and keep only tile requests with a zoom from 0 to 30."""
    return parse_requests(log).filter("status = 'valid'").drop("status")


def get_requested_keys(requests: DataFrame) -> DataFrame:
    """Return the distinct layer and tile keys from valid requests."""
    return requests.filter("layer IS NOT NULL").select(TILE_KEY).distinct()


def count_requests_per_key(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per layer and tile key."""
    distinct_requests = (
        requests.filter("layer IS NOT NULL").select("request_id", *TILE_KEY).distinct()
    )
    return distinct_requests.groupBy(TILE_KEY).agg(F.count("*").alias("requests"))


def filter_requests_in_bounds(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Keep the valid requests within the key bounds declared in their level's ``metadata``."""
    bounds = F.struct(*(F.col("metadata")[name].alias(name) for name in KEY_BOUNDS))
    level_bounds = broadcast_if_small(
        metadata.select(*LEVEL_KEY, bounds.alias("bounds"))
    )
    is_in_bounds = within_bounds("bounds", "tile_col", "tile_row")
    return (
        requests.join(level_bounds, LEVEL_KEY)
        .filter(is_in_bounds)
        .select(requests.columns)
    )


def compute_tile_footprints(keys: DataFrame) -> DataFrame:
    """Return each distinct key within the grid, with its zoom's ``layout`` and its ``extent``."""
    key_cols = ["zoom", "tile_col", "tile_row"]
    valid_keys = keys.select(key_cols).distinct().filter(in_grid(*key_cols))
    return valid_keys.withColumns(
        {"layout": zoom_layout("zoom"), "extent": key_to_extent(*key_cols)}
    )


def estimate_demand(requests: DataFrame) -> DataFrame:
    """Estimate distinct ``tiles`` and ``viewers`` per layer and ``period`` (each day, and ``all``).

    The log is scanned once. HyperLogLog sketches with a standard error of 0.8% are built per day
    and merged for the whole log, so only a few kilobytes are shuffled per layer, day and task.
    """
    day = F.expr("string(date(requested_at)) AS day")
    daily_sketches = (
        requests.filter("layer IS NOT NULL AND requested_at IS NOT NULL")
        .groupBy("layer", day)
        .agg(
            F.expr("hll_sketch_agg(xxhash64(zoom, tile_col, tile_row), 14) AS tiles"),
            F.expr("hll_sketch_agg(viewer_id, 14) AS viewers"),
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "*", "explode(array(day, 'all')) AS period"
    )
    return period_sketches.groupBy("layer", "period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("tiles", "viewers")
        )
    )
