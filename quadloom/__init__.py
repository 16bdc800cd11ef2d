"""Quadloom: map tiles from raster imagery, as Spark DataFrame jobs.

``sources`` reads and writes GeoTIFF folders and tile catalogs, ``functions`` provides column
functions, ``operators`` transforms DataFrames, ``plans`` and ``streaming`` combine them into
jobs, and ``queries`` runs each job over a folder of Parquet tables.
"""

__version__ = "0.1.0"
