"""Command-line interface for the main jobs, run with ``python -m quadloom`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.functions.color import color_space_name
from quadloom.functions.crs import read_crs_definitions
from quadloom.operators.coloring import render_tiles
from quadloom.operators.lookup import lookup_tile
from quadloom.operators.metadata import layout_report
from quadloom.plans import pictures
from quadloom.plans.ingest import (
    ingest,
    ingest_from_settings,
    ingest_resumably,
    ingest_to_png_folder,
)
from quadloom.plans.maintenance import apply_updates, refresh_pyramid
from quadloom.plans.serving import preview_level, serve_from_files, serve_from_tiles
from quadloom.plans.settings import DEFAULT_SETTINGS, IngestSettings
from quadloom.raster.projections import BUILT_IN_CRS
from quadloom.schema import CELL_TYPES, MAX_ZOOM, RESAMPLE_METHODS
from quadloom.session import create_session
from quadloom.sources.catalog import Catalog, LevelNotStored
from quadloom.sources.delivery import list_files, watch_files
from quadloom.sources.geotiff import (
    validate_files,
    mark_duplicate_files,
    read_headers,
    filter_usable_files,
)
from quadloom.sources.outputs import PNG_TILE_PATH, publish, write_images
from quadloom.sources.tables import SCHEMAS
from quadloom.sources.windows import Extent, KeyRange
from quadloom.streaming.catalog import stream_files_to_catalog
from quadloom.streaming.feed import run_available_now

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its report or save it as a table."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        report = args.run(SparkSession.getActiveSession() or create_session(), args)
    except (ValueError, LevelNotStored) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.report:
        publish(report, args.report)
    else:
        report.show(args.show, truncate=False)


def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the header metadata of every GeoTIFF in a folder."""
    color_space = F.when(F.isnull("problem"), color_space_name("color_space")).alias(
        "color_space"
    )
    metadata_columns = "crs", "n_cols", "n_rows", "band_count", "cell_type", "extent"
    headers = read_headers(list_files(spark, args.input))
    return headers.select("path", "problem", color_space, *metadata_columns)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Decode every GeoTIFF in a folder and report invalid and duplicate files."""
    validated_df = mark_duplicate_files(validate_files(list_files(spark, args.input)))
    return validated_df.select("file_id", "path", "status", "copy_of")


def _layout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the tile rows and columns that each layer's Web Mercator GeoTIFFs cover."""
    georeferenced_df = read_headers(list_files(spark, args.input)).filter(
        "extent IS NOT NULL"
    )
    return layout_report(georeferenced_df, args.min_zoom, args.max_zoom)


def _thumbnails(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write thumbnails: JPEG for multiband GeoTIFFs and PNG for single-band ones."""
    usable_df = filter_usable_files(
        list_files(spark, args.input), storage.join_path(args.output, "_quarantine")
    )
    jobs = pictures.true_color_thumbnails, pictures.palette_thumbnails
    jpegs, pngs = (job(usable_df, args.output, args.factor) for job in jobs)
    written_df = jpegs.unionByName(pngs).selectExpr(
        "file_id", "path AS thumbnail", "width", "height"
    )
    return usable_df.select("file_id", "path").join(written_df, "file_id")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a folder of GeoTIFFs into a catalog of tile pyramids."""
    job = ingest_resumably if args.resumable else ingest
    return _levels(job(spark, args.input, args.catalog, _build_settings(spark, args)))


def _ingest_layers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest layers using per-layer settings from a Parquet table."""
    settings = _read(spark, "ingest_settings", args.settings)
    return ingest_from_settings(settings, args.input, args.catalog)


def _ingest_png(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a folder of GeoTIFFs directly into a folder of PNG tiles."""
    written_df = ingest_to_png_folder(
        spark, args.input, args.output, _build_settings(spark, args)
    )
    return written_df.groupBy("layer", "zoom").count().orderBy("layer", "zoom")


def _ingest_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally mosaic GeoTIFFs added since the last run into a catalog's highest zoom."""
    catalog = Catalog(spark, args.catalog)
    files = watch_files(spark, args.input)
    checkpoint_dir = storage.join_path(catalog.folder, "arrivals")
    run_available_now(
        stream_files_to_catalog(
            files, catalog, checkpoint_dir, _build_settings(spark, args)
        )
    )
    return _levels(catalog)


def _update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a Parquet table of puts, patches and deletes to a catalog."""
    catalog = Catalog(spark, args.catalog)
    updates = _read(spark, "tile_updates", args.updates)
    if args.pyramid_from is None:
        apply_updates(catalog, updates)
    else:
        refresh_pyramid(catalog, updates, args.pyramid_from)
    return _levels(catalog)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a catalog's updated levels and list the folders it no longer references."""
    catalog = Catalog(spark, args.catalog)
    catalog.compact()
    return spark.createDataFrame(zip(catalog.unused_folders()), "unused_folder string")


def _list_levels(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a catalog's levels with their metadata."""
    return _levels(Catalog(spark, args.catalog))


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the first tile of each layer at the given zoom as a PNG."""
    previews = preview_level(
        Catalog(spark, args.catalog), args.zoom, args.output, args.layer
    )
    return previews.select("layer", "header", "names", "tiles", "path")


def _tile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up a stored tile by key and write it as a PNG."""
    level = Catalog(spark, args.catalog).read([args.layer], args.zoom)
    tile = lookup_tile(
        level, layer=args.layer, zoom=args.zoom, col=args.col, row=args.row
    )
    return write_images(render_tiles(tile), args.output, PNG_TILE_PATH).select(
        "path", "width", "n"
    )


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Serve a Parquet log of tile requests from a catalog and publish the PNG images."""
    requests = _read(spark, "tile_requests", args.log)
    palettes = _read(spark, "layer_palettes", *args.palettes)
    responses = serve_from_tiles(
        Catalog(spark, args.catalog).read(), requests, palettes, args.output
    )
    return responses.select(
        "request_id", "status", "layer", "zoom", "tile_col", "tile_row"
    )


def _serve_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Serve a Parquet log of tile requests directly from a folder of Web Mercator GeoTIFFs."""
    requests = _read(spark, "tile_requests", args.log)
    responses = serve_from_files(list_files(spark, args.input), requests, args.output)
    return responses.select(
        "request_id", "status", "layer", "zoom", "tile_col", "tile_row"
    )


def _window(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a level's tiles that fall in a key range or intersect an extent as PNGs."""
    window = KeyRange(*args.keys) if args.keys else Extent(*args.extent)
    tiles = Catalog(spark, args.catalog).read_window(args.layer, args.zoom, window)
    return write_images(render_tiles(tiles), args.output, PNG_TILE_PATH).select(
        "path", "n"
    )


def _read(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def _levels(catalog: Catalog) -> DataFrame:
    metadata_df = catalog.attributes().filter("name = 'metadata'")
    return metadata_df.selectExpr("layer", "zoom", "value AS metadata").orderBy(
        "layer", "zoom"
    )


def _build_settings(spark: SparkSession, args: Arguments) -> IngestSettings:
    options = {name: getattr(args, name) for name in vars(DEFAULT_SETTINGS)}
    custom_crs = read_crs_definitions(
        _read(spark, "crs_definitions", *args.crs_definitions)
    )
    return IngestSettings(**options | {"projections": args.projections | custom_crs})


def _optional_type(convert: Callable) -> Callable:
    def value(text: str):
        return None if text == "none" else convert(text)

    return value


def _add_settings_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    add_option = parser.add_argument
    add_option(
        "--nodata",
        type=_optional_type(float),
        help="a further missing value, or 'none'",
    )
    add_option("--resample", choices=RESAMPLE_METHODS)
    add_option("--tile-size", type=int)
    add_option("--no-pyramid", dest="pyramid", action="store_false")
    add_option(
        "--max-zoom",
        type=_optional_type(int),
        help="the finest zoom, or 'none' to fit the files",
    )
    add_option(
        "--cell-type",
        type=_optional_type(str),
        help=f"one of {CELL_TYPES}, or 'none' to keep it",
    )
    add_option("--all-bands", action="store_true")
    add_option("--threshold", type=float, help="for fitting the zoom to the files")
    crs_kwargs = {"dest": "projections", "action": "store_const", "const": BUILT_IN_CRS}
    add_option(
        "--built-in-crs", **crs_kwargs, help="also accept the built-in national grids"
    )
    add_option(
        "--crs-definitions",
        action="append",
        default=[],
        help="a Parquet table of more systems",
    )
    parser.set_defaults(**vars(DEFAULT_SETTINGS))
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quadloom", description="Map tiles from raster imagery."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--report", help="publish the whole report as a table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="otherwise, rows of it to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("inspect", _inspect, "input")
    add_command("validate", _validate, "input")
    layout = add_command("layout", _layout, "input")
    layout.add_argument("--min-zoom", type=int, default=0)
    layout.add_argument("--max-zoom", type=int, default=MAX_ZOOM)
    thumbnails = add_command("thumbnails", _thumbnails, "input", "output")
    thumbnails.add_argument("--factor", type=int, default=2)
    ingest_parser = _add_settings_arguments(
        add_command("ingest", _ingest, "input", "catalog")
    )
    ingest_parser.add_argument(
        "--resumable", action="store_true", help="keep finished levels on a restart"
    )
    add_command("ingest-layers", _ingest_layers, "settings", "input", "catalog")
    _add_settings_arguments(add_command("ingest-png", _ingest_png, "input", "output"))
    _add_settings_arguments(add_command("ingest-new", _ingest_new, "input", "catalog"))
    update = add_command("update", _update, "catalog", "updates")
    update.add_argument(
        "--pyramid-from", type=int, help="apply this zoom and rebuild those above"
    )
    add_command("compact", _compact, "catalog")
    add_command("levels", _list_levels, "catalog")
    preview = add_command("preview", _preview, "catalog", "output")
    preview.add_argument("--zoom", type=int, required=True)
    preview.add_argument("--layer", action="append")
    tile = add_command("tile", _tile, "catalog", "output")
    tile.add_argument("--layer", required=True)
    for name in ("--zoom", "--col", "--row"):
        tile.add_argument(name, type=int, required=True)
    serve = add_command("serve", _serve, "catalog", "log", "output")
    serve.add_argument(
        "--palettes", action="append", default=[], help="a Parquet palette table"
    )
    add_command("serve-files", _serve_files, "input", "log", "output")
    window = add_command("window", _window, "catalog", "output")
    window.add_argument("--layer", required=True)
    window.add_argument("--zoom", type=int, required=True)
    bounds_group = window.add_mutually_exclusive_group(required=True)
    bounds_group.add_argument("--keys", type=int, nargs=4, metavar=KeyRange._fields)
    bounds_group.add_argument("--extent", type=float, nargs=4, metavar=Extent._fields)
    return parser
