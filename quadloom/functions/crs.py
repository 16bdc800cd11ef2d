"""Column functions for coordinate reference systems (CRS) and point reprojection."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.functions.grid import as_column
from quadloom.raster.projections import (
    BUILT_IN_CRS,
    FAMILIES,
    Definition,
    Projection,
    transform,
)
from quadloom.schema import WEB_MERCATOR
from quadloom.session import configure_session

_STANDARD_CRS_PATTERN = r"\AEPSG:(4326|3857|32[67](0[1-9]|[1-5][0-9]|60))\z"


def is_standard_crs(crs: Column | str) -> Column:
    """Return whether a CRS is WGS 84 longitude/latitude, Web Mercator or a WGS 84 UTM zone.

    These need no datum shift, so jobs accept them by default.
    """
    return F.coalesce(as_column(crs).rlike(_STANDARD_CRS_PATTERN), F.lit(False))


def is_allowed_crs(crs: Column | str, extra_crs: Collection[str]) -> Column:
    """Return whether a CRS is standard or listed in ``extra_crs``."""
    allowlist = F.from_json(F.lit(json.dumps(list(extra_crs))), "array<string>")
    return is_standard_crs(crs) | F.coalesce(
        F.array_contains(allowlist, as_column(crs)), F.lit(False)
    )


def read_crs_definitions(registry_df: DataFrame) -> dict[str, Definition]:
    """Collect CRS definitions from a table with a ``crs`` column and the ``Definition`` fields.

    Rows with an unknown family, a missing value or a standard CRS are skipped.
    """
    valid_df = registry_df.dropna().filter(
        F.col("family").isin(*FAMILIES) & ~is_standard_crs("crs")
    )
    rows = (row.asDict() for row in valid_df.collect())
    return {row.pop("crs"): Definition(**row) for row in rows}


def project_point(
    x: Column,
    y: Column,
    source_crs: Column,
    target_crs: Column,
    projections: Mapping[str, Projection] | None = None,
) -> Column:
    """Reproject a point to ``target_crs``, returning a struct of ``x`` and ``y``.

    Both are NaN if either CRS is neither built in nor provided in ``projections``.
    """
    configure_session(SparkSession.active(), wide_rows=False)
    projections_by_crs = BUILT_IN_CRS | dict(projections or {})

    def project(xs, ys, crs_pairs):
        xs = xs.to_numpy(zero_copy_only=False)
        ys = ys.to_numpy(zero_copy_only=False)
        crs_pairs = crs_pairs.dictionary_encode()
        pair_indices = crs_pairs.indices.to_numpy()
        projected = np.full((2, len(xs)), np.nan)
        for index, crs_pair in enumerate(crs_pairs.dictionary.to_pylist()):
            projection_pair = [
                projections_by_crs.get(crs) for crs in crs_pair.split(">")
            ]
            if len(projection_pair) == 2 and all(projection_pair):
                mask = pair_indices == index
                projected[:, mask] = transform(xs[mask], ys[mask], *projection_pair)
        return pa.StructArray.from_arrays(list(projected), ["x", "y"])

    crs_pair = F.concat_ws(">", source_crs, target_crs)
    return F.arrow_udf(project, "x double, y double")(
        x.cast("double"), y.cast("double"), crs_pair
    )


def mercator_cell_size(
    crs: Column | str,
    extent: Column | str,
    cols: Column | str,
    projections: Mapping[str, Projection] | None = None,
) -> Column:
    """Return the cell width in Web Mercator metres, measured between the northern corners."""
    extent, crs_pair = as_column(extent), (as_column(crs), F.lit(WEB_MERCATOR))
    west, east = (
        project_point(extent[edge], extent["ymax"], *crs_pair, projections)
        for edge in ("xmin", "xmax")
    )
    return F.hypot(east["x"] - west["x"], east["y"] - west["y"]) / as_column(cols)
