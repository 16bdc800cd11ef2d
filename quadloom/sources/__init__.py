"""Readers and writers: Parquet tables, GeoTIFF folders, tile catalogs and image folders."""
