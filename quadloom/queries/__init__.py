"""Predefined queries. Each takes a session and a folder containing the tables in ``sources.tables``.

A query runs one job over the full tables and returns the result as flat rows. For jobs that produce
tiles, the result has the checksums ``n``, ``total`` and ``weighted`` instead of the cells. Jobs that
write take an optional ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``.
"""
