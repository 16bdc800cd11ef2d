"""Validate GeoTIFF files and read their headers, tags, colour maps and chunks as DataFrames.

Functions take a file table from ``sources.delivery``. Tasks read only the byte ranges they
need, and large files are split into windows that are validated and decoded in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.batches import Row, build_schema, parse_schema, flat_map
from quadloom.formats.compression import DECOMPRESSORS, UNCOMPRESSED
from quadloom.formats.tiff import MalformedTiffError, NotTiffError, Tag, TiffFile
from quadloom.functions.crs import is_allowed_crs
from quadloom.functions.grid import Operand, as_column
from quadloom.operators.joins import broadcast_if_small, lookup_join
from quadloom.raster.tile import Tile, mask_missing
from quadloom.schema import EXTENT_SCHEMA, PACKED_TILE_SCHEMA, TILE_SIZE
from quadloom.session import materialize, repartition_by_keys
from quadloom.sources.delivery import list_files
from quadloom.sources.outputs import publish

WINDOW_SIDE = 2048
CELLS_PER_CHECK = 1 << 26

_HEADER_SCHEMA = """
    n_bytes bigint, problem string, tiff_type string, color_space bigint, has_color_map boolean,
    n_cols int, n_rows int, band_count int, cell_type string, nodata double,
    block_cols int, block_rows int, geo_keys map<bigint,bigint>,
    scale array<double>, tie array<double>, matrix array<double>,
    images array<struct<overview:int,n_cols:int,n_rows:int,supported:boolean>>"""

# GeoKey IDs, and the sentinel value for a user-defined CRS, which has no EPSG code.
_RASTER_TYPE = 1025
_GEOGRAPHIC_CRS = 2048
_PROJECTED_CRS = 3072
_USER_DEFINED = 32767


def read_geotiffs(
    spark: SparkSession,
    folder: str,
    quarantine: str,
    bands: Sequence[int] | None = None,
    chunk_size: int = TILE_SIZE,
) -> DataFrame:
    """Read a GeoTIFF directory or file as a chunk table; record invalid files in ``quarantine``."""
    return read_chunks(
        filter_usable_files(list_files(spark, folder), quarantine), bands, chunk_size
    )


@contextmanager
def open_tiff(location: str, read_ahead: int = 1 << 19) -> Iterator[TiffFile]:
    """Open a file that is known to be well-formed, to read its pixels."""
    with storage.open_file(location) as source:
        yield TiffFile(source, checked=True, read_ahead=read_ahead)


def read_headers(files_df: DataFrame) -> DataFrame:
    """Add header columns for each file's full-resolution image, without decoding pixels.

    If the header cannot be read, ``problem`` is ``not_tiff`` or ``malformed`` and the header
    fields are null. ``extent``, ``cell_width`` and ``cell_height`` are null unless the image is
    north-up. ``images`` lists the full-resolution image and its overviews.
    """

    def read_header(row: Row):
        try:
            with storage.open_file(row["location"]) as source:
                row["n_bytes"] = source.size()
                row |= _extract_header(TiffFile(source))
        except (FileNotFoundError, NotTiffError):
            row["problem"] = "not_tiff"
        except MalformedTiffError:
            row["problem"] = "malformed"
        yield row

    def build_geotransform_sql(
        xmin: str, ymax: str, width: str, height: str, is_unrotated: str = "true"
    ) -> str:
        is_finite = f"abs({xmin}) + abs({ymax}) + {width} + {height} < double('inf')"
        return f"""if({is_unrotated} AND {width} > 0 AND {height} > 0 AND {is_finite},
            struct({xmin} AS x, {ymax} AS y, {width} AS width, {height} AS height), NULL)"""

    tie_point_sql = build_geotransform_sql(
        "get(tie, 3) - get(tie, 0) * get(scale, 0)",
        "get(tie, 4) + get(tie, 1) * get(scale, 1)",
        "get(scale, 0)",
        "get(scale, 1)",
    )
    matrix_sql = build_geotransform_sql(
        "get(matrix, 3)",
        "get(matrix, 7)",
        "get(matrix, 0)",
        "(-get(matrix, 5))",
        "get(matrix, 1) = 0 AND get(matrix, 4) = 0",
    )
    epsg_code = f"coalesce(geo_keys[{_PROJECTED_CRS}], geo_keys[{_GEOGRAPHIC_CRS}])"
    # Raster type 2 (PixelIsPoint) means coordinates refer to a cell's centre, not its corner.
    cell_offset = f"if(geo_keys[{_RASTER_TYPE}] = 2, 0.5D, 0)"
    xmin = f"place.x - {cell_offset} * place.width"
    ymax = f"place.y + {cell_offset} * place.height"
    extent_sql = f"""struct({xmin} AS xmin, {ymax} - n_rows * place.height AS ymin,
                        {xmin} + n_cols * place.width AS xmax, {ymax} AS ymax)"""
    schema = build_schema(files_df, files_df.columns, _HEADER_SCHEMA)
    return (
        flat_map(repartition_by_keys(files_df, "file_id"), read_header, schema)
        .selectExpr("*", f"coalesce({tie_point_sql}, {matrix_sql}) AS place")
        .selectExpr(
            "* EXCEPT (geo_keys, scale, tie, matrix, place)",
            f"concat('EPSG:', nullif({epsg_code}, {_USER_DEFINED})) AS crs",
            f"if(place IS NULL, NULL, {extent_sql}) AS extent",
            "place.width AS cell_width",
            "place.height AS cell_height",
        )
    )


def read_tags(files_df: DataFrame) -> DataFrame:
    """Read metadata tags as ``name`` and ``value`` rows; ``band`` is null for file-level tags."""

    def extract_tags(tiff: TiffFile):
        for (band, name), value in tiff.images[0].items().items():
            yield {"band": band, "name": name, "value": value}

    return _flat_map_well_formed_files(
        files_df, extract_tags, "band int, name string, value string"
    )


def read_color_maps(files_df: DataFrame) -> DataFrame:
    """Return one row per colour map entry, with its ``value`` and opaque ``rgba`` colour."""
    return _read_color_map_arrays(files_df).selectExpr(
        "file_id", "posexplode(colors) AS (value, rgba)"
    )


def read_layer_palettes(files_df: DataFrame) -> DataFrame:
    """Build a palette table from each layer's first colour map, ordered by ``file_id``."""
    palettes_df = (
        _read_color_map_arrays(files_df)
        .groupBy("layer")
        .agg(F.min_by("colors", "file_id").alias("colors"))
    )
    return palettes_df.selectExpr("layer", "posexplode(colors) AS (value, rgba)")


def choose_overview(factor: Operand) -> Column:
    """Select the smallest of ``images`` with enough resolution to downsample by ``factor``."""
    target_cols, target_rows = (
        reduced_size(dimension, factor) for dimension in ("n_cols", "n_rows")
    )

    def meets_target_size(image: Column) -> Column:
        return (image["n_cols"] >= target_cols) & (image["n_rows"] >= target_rows)

    def size_sort_key(image: Column) -> Column:
        return F.struct(
            image["n_cols"].cast("long") * image["n_rows"], image.alias("image")
        )

    return F.array_min(
        F.transform(F.filter("images", meets_target_size), size_sort_key)
    )["image"]


def reduced_size(side: str, factor: Operand) -> Column:
    """Divide the image dimension ``side`` by ``factor``, rounding down to a minimum of one cell."""
    return F.greatest(F.call_function("div", side, as_column(factor)), F.lit(1)).cast(
        "int"
    )


def validate_headers(
    files_df: DataFrame, extra_crs_codes: Collection[str] = ()
) -> DataFrame:
    """Read the files' headers and add a validation ``status``, without decoding pixels.

    The status is the first of ``not_tiff``, ``malformed``, ``not_placed``, ``unknown_crs`` and
    ``unsupported`` that applies, or ``ok``. A CRS must be standard or in ``extra_crs_codes``.
    """
    status = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("extent").isNull(), "not_placed")
        .when(~is_allowed_crs("crs", extra_crs_codes), "unknown_crs")
        .when(F.expr("array_contains(images.supported, false)"), "unsupported")
        .otherwise("ok")
    )
    return read_headers(files_df).withColumn("status", status).drop("problem")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Run ``validate_headers``, then ``check_pixels``."""
    return check_pixels(validate_headers(files_df))


def check_pixels(headers_df: DataFrame) -> DataFrame:
    """Set the status ``bad_pixels`` on files with an undecodable block; materialize the result."""
    num_parts_sql = f"if(status = 'ok', ceil(double(n_cols) * n_rows * band_count / {CELLS_PER_CHECK}), 1)"
    parts_df = headers_df.selectExpr(
        "*", f"least({num_parts_sql}, n_bytes) AS parts"
    ).selectExpr("*", "explode(sequence(0, greatest(parts, 1) - 1)) AS part")

    def check_blocks(row: Row):
        if row["status"] == "ok" and not _can_decode_blocks(
            row["location"], row["part"], row["parts"]
        ):
            row["status"] = "bad_pixels"
        yield row

    schema = build_schema(parts_df, parts_df.columns)
    part_status_df = flat_map(
        repartition_by_keys(parts_df, "file_id", "part"), check_blocks, schema
    )
    file_status_df = part_status_df.withColumn(
        "status", F.expr("min(status) OVER (PARTITION BY file_id)")
    )
    return materialize(file_status_df.filter("part = 0").drop("part", "parts"))


def get_unusable_files(
    checked: DataFrame, corrupt_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the files that are not ``ok`` or are in ``corrupt_ids_df``, with a ``reason``."""
    invalid_df = checked.filter("status <> 'ok'")
    if corrupt_ids_df is not None:
        corrupt_df = checked.join(corrupt_ids_df, "file_id", "left_semi")
        invalid_df = invalid_df.unionByName(
            corrupt_df.withColumn("status", F.lit("bad_pixels"))
        )
    return invalid_df.selectExpr("file_id", "layer", "path", "status AS reason")


def filter_usable_files(
    files_df: DataFrame, quarantine: str, predicate: Column | None = None
) -> DataFrame:
    """Validate the files, record the invalid ones in ``quarantine`` and return the valid ones.

    Files with a valid header that does not match ``predicate`` are dropped without being decoded.
    """
    headers_df = validate_headers(files_df)
    if predicate is not None:
        headers_df = headers_df.filter(predicate | (F.col("status") != "ok"))
    validated_df = check_pixels(headers_df)
    publish(get_unusable_files(validated_df), quarantine)
    return validated_df.filter("status = 'ok'")


def mark_duplicate_files(checked: DataFrame) -> DataFrame:
    """Add ``copy_of``: for a valid file, the smallest earlier ``file_id`` with identical content.

    Only files with the same size and extent as another file are read and hashed.
    """

    def hash_file(row: Row):
        digest = hashlib.sha256()
        with storage.open_file(row["location"]) as source:
            while block := source.read(min(row["n_bytes"], 8 << 20)):
                digest.update(block)
        yield row | {"digest": digest.digest()}

    match_keys = ["n_bytes", "extent"]
    valid_df = checked.filter("status = 'ok'").select(
        "file_id", "location", *match_keys
    )
    duplicate_keys_df = valid_df.groupBy(match_keys).count().filter("count > 1")
    candidates_df = repartition_by_keys(
        lookup_join(valid_df, duplicate_keys_df, match_keys), "file_id"
    )
    digests_df = materialize(
        flat_map(
            candidates_df, hash_file, parse_schema("file_id bigint, digest binary")
        )
    )
    originals_df = digests_df.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    duplicates_df = (
        lookup_join(digests_df, originals_df, ["digest"])
        .filter("copy_of < file_id")
        .drop("digest")
    )
    return checked.join(duplicates_df, "file_id", "left")


def explode_windows(valid_df: DataFrame, alignment: int = 1) -> DataFrame:
    """Explode each file into one row per window of a few million cells, with bounds in ``box``.

    Windows start at multiples of ``alignment`` and span whole blocks where possible, so a file
    stored in strips gets full-width windows and few blocks are decoded twice. ``window`` is the
    window's index and ``windows`` is the file's window count.
    """
    step_x_sql = f"ceil(ceil({WINDOW_SIDE} / block_cols) * block_cols / {alignment}) * {alignment}"
    step_y_sql = f"{WINDOW_SIDE**2} / least(n_cols, step_x)"
    step_y_sql = f"ceil(ceil({step_y_sql} / block_rows) * block_rows / {alignment}) * {alignment}"
    return (
        valid_df.selectExpr("*", f"{step_x_sql} AS step_x", f"{step_y_sql} AS step_y")
        .selectExpr("*", "explode(sequence(0, n_rows - 1, step_y)) AS north")
        .selectExpr("*", "explode(sequence(0, n_cols - 1, step_x)) AS west")
        .selectExpr(
            "* EXCEPT (step_x, step_y, west, north, images)",
            """struct(west, north, least(west + step_x, n_cols) AS east,
                      least(north + step_y, n_rows) AS south) AS box""",
            "north div step_y * ceil(n_cols / step_x) + west div step_x AS window",
            "ceil(n_rows / step_y) * ceil(n_cols / step_x) AS windows",
        )
    )


def read_and_validate_window(
    window: Row, bands: list[int], bounds: Iterable[int], check_rest: bool = True
) -> np.ndarray | None:
    """Read the samples in ``bounds`` for an ``explode_windows`` row; return None if corrupt.

    With ``check_rest``, also decode this window's partition of the blocks that no window reads:
    overviews and the planes of other bands. Together, the windows then validate the whole file in
    a single pass.
    """
    with open_tiff(window["location"]) as tiff:
        try:
            if check_rest:
                _decode_block_partition(
                    tiff, window["window"], window["windows"], bands
                )
            return tiff.read_window(tiff.images[0], bands, *bounds)
        except ValueError:
            return None


def read_chunks(
    valid_df: DataFrame, bands: Sequence[int] | None = None, chunk_size: int = TILE_SIZE
) -> DataFrame:
    """Decode valid files into a chunk table, with the ``file_id`` as ``source_id``.

    ``bands`` selects bands by index and defaults to all. Files missing a selected band are skipped.
    """
    return _read_chunks(valid_df, bands, chunk_size, check_rest=False)


def materialize_chunks(
    headers_df: DataFrame,
    bands: Sequence[int] | None = None,
    chunk_size: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Decode files whose pixels have not been validated into a materialized chunk table.

    Returns the chunks of the files that decode fully, and the ``file_id`` of each corrupt file.
    """
    chunks_df = materialize(
        _read_chunks(headers_df, bands, chunk_size, check_rest=True)
    )
    corrupt_ids_df = broadcast_if_small(
        chunks_df.filter("x_off IS NULL").selectExpr("source_id AS file_id")
    )
    return (
        chunks_df.join(corrupt_ids_df, F.expr("source_id = file_id"), "left_anti"),
        corrupt_ids_df,
    )


def _read_chunks(
    headers_df: DataFrame,
    bands: Sequence[int] | None,
    chunk_size: int,
    check_rest: bool,
) -> DataFrame:
    """Decode windows into chunks. With ``check_rest``, a corrupt one yields only ``source_id``."""

    def decode_window(row: Row):
        west, north, east, south = bounds = row["box"].values()
        selected_bands = list(range(row["band_count"]) if bands is None else bands)
        if (
            samples := read_and_validate_window(row, selected_bands, bounds, check_rest)
        ) is None:
            if not check_rest:
                raise ValueError(f"{row['location']} does not decode")
            yield {"source_id": row["file_id"]}
            return
        xmin = row["extent"]["xmin"]
        ymax = row["extent"]["ymax"]
        for y in range(north, south, chunk_size):
            for x in range(west, east, chunk_size):
                cells = samples[:, y - north :, x - west :][:, :chunk_size, :chunk_size]
                yield {
                    "source_id": row["file_id"],
                    "layer": row["layer"],
                    "chunk_col": x // chunk_size,
                    "chunk_row": y // chunk_size,
                    "x_off": x,
                    "y_off": y,
                    "source_cols": row["n_cols"],
                    "source_rows": row["n_rows"],
                    "crs": row["crs"],
                    "extent": (
                        xmin + x * row["cell_width"],
                        ymax - (y + cells.shape[1]) * row["cell_height"],
                        xmin + (x + cells.shape[2]) * row["cell_width"],
                        ymax - y * row["cell_height"],
                    ),
                    "tile": Tile.of(
                        mask_missing(cells, row["nodata"]), row["cell_type"]
                    ),
                }

    if bands is not None:
        headers_df = headers_df.filter(F.col("band_count") > max(bands))
    schema = parse_schema(
        "source_id bigint, layer string, chunk_col int, chunk_row int, x_off int, y_off int, "
        f"source_cols int, source_rows int, crs string, extent {EXTENT_SCHEMA}, tile {PACKED_TILE_SCHEMA}"
    )
    return flat_map(
        repartition_by_keys(explode_windows(headers_df, chunk_size), "file_id", "box"),
        decode_window,
        schema,
    )


def _extract_header(tiff: TiffFile) -> Row:
    base_image = tiff.images[0]
    supported_codecs = (UNCOMPRESSED, *DECOMPRESSORS)
    return {
        "tiff_type": "BigTiff" if tiff.big else "Tiff",
        "color_space": base_image.number(Tag.COLOR_SPACE),
        "has_color_map": Tag.COLOR_MAP in base_image.tags,
        "n_cols": base_image.cols,
        "n_rows": base_image.rows,
        "band_count": base_image.band_count,
        "cell_type": base_image.cell_type,
        "nodata": base_image.nodata(),
        "block_cols": base_image.block_cols,
        # Uncompressed blocks can be read row by row, regardless of block height.
        "block_rows": (
            1 if base_image.compression == UNCOMPRESSED else base_image.block_rows
        ),
        "geo_keys": base_image.geo_keys(),
        "scale": base_image.reals(Tag.PIXEL_SCALE),
        "tie": base_image.reals(Tag.TIE_POINT),
        "matrix": base_image.reals(Tag.TRANSFORMATION),
        "images": [
            (
                index,
                image.cols,
                image.rows,
                image.cell_type is not None and image.compression in supported_codecs,
            )
            for index, image in enumerate(tiff.images)
        ],
    }


def _can_decode_blocks(location: str, part_index: int, num_parts: int) -> bool:
    with open_tiff(location) as tiff:
        try:
            _decode_block_partition(tiff, part_index, num_parts)
        except ValueError:
            return False
    return True


def _decode_block_partition(
    tiff: TiffFile, part_index: int, num_parts: int, skip_bands: Collection[int] = ()
) -> None:
    """Decode one partition of the blocks, except full-resolution blocks holding ``skip_bands``."""
    base_image = tiff.images[0]
    skip_planes = {band if base_image.planar else 0 for band in skip_bands}
    for image in tiff.images:
        num_blocks = image.block_count
        blocks_per_plane = image.blocks_down * image.blocks_across
        for index in range(
            num_blocks * part_index // num_parts,
            num_blocks * (part_index + 1) // num_parts,
        ):
            if image is not base_image or index // blocks_per_plane not in skip_planes:
                tiff.read_block(image, index, 0, 0)


def _read_color_map_arrays(files_df: DataFrame) -> DataFrame:
    def extract_color_map(tiff: TiffFile):
        if (colors := tiff.images[0].color_map()) is not None:
            yield {"colors": colors}

    return _flat_map_well_formed_files(
        files_df, extract_color_map, "colors array<bigint>"
    )


def _flat_map_well_formed_files(
    files_df: DataFrame,
    extract_fn: Callable[[TiffFile], Iterable[Row]],
    schema_ddl: str,
) -> DataFrame:
    def read_file(row: Row):
        try:
            with storage.open_file(row["location"]) as source:
                yield from (row | record for record in extract_fn(TiffFile(source)))
        except (FileNotFoundError, NotTiffError, MalformedTiffError):
            return

    schema = build_schema(files_df, ["file_id", "layer"], schema_ddl)
    return flat_map(repartition_by_keys(files_df, "file_id"), read_file, schema)
