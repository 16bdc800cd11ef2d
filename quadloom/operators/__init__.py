"""DataFrame transformations over tables of chunks and tiles."""
