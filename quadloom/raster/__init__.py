"""NumPy helpers that work on one tile at a time inside Spark tasks."""
