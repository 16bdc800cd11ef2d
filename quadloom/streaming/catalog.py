"""Incremental catalog updates from streams of files or tile updates.

These jobs are stateless. Each stored tile records the precedence of its cells, so a micro-batch
reads and writes only the affected tiles, and late, duplicate or replayed batches produce the same
cell values as in-order processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quadloom import storage
from quadloom.functions.cells import wrap_overflow
from quadloom.operators.updates import get_rejected_updates, filter_valid_updates
from quadloom.plans.file_mosaic import tile_files
from quadloom.plans.maintenance import merge_with_stored, compute_updated_tiles
from quadloom.plans.settings import DEFAULT_SETTINGS, IngestSettings
from quadloom.sources.catalog import Catalog
from quadloom.sources.outputs import append_batch
from quadloom.streaming.feed import for_each_batch


def stream_updates_to_catalog(
    updates: DataFrame, catalog: Catalog, job_dir: str
) -> DataStreamWriter:
    """Apply a stream of puts, patches and deletes; invalid ones go to ``<job_dir>/rejected``."""
    rejected_dir = storage.join_path(job_dir, "rejected")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(get_rejected_updates(batch), rejected_dir, batch_id, ["update_id"])
        catalog.amend(compute_updated_tiles(catalog, filter_valid_updates(batch)))
        catalog.fold_amendments()

    return for_each_batch(updates, apply_batch, job_dir)


def stream_files_to_catalog(
    files: DataFrame,
    catalog: Catalog,
    job_dir: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Mosaic files from ``delivery.watch_files`` into the catalog at ``settings.max_zoom``.

    No pyramid is built. Rejected files are recorded in ``<job_dir>/rejected``.
    """
    if settings.max_zoom is None or settings.cell_type is None or settings.all_bands:
        raise ValueError(
            "a stream cannot take its zoom, cell type or bands from files yet to come"
        )
    rejected_dir = storage.join_path(job_dir, "rejected")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        tiled = tile_files(batch, settings)
        append_batch(tiled.unusable, rejected_dir, batch_id, ["file_id"])
        fragments = tiled.fragments.withColumn("tile", wrap_overflow("tile"))
        catalog.amend(merge_with_stored(catalog, fragments))
        catalog.fold_amendments()

    return for_each_batch(files, ingest_batch, job_dir)
