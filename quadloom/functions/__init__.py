"""Column functions for keys, extents, tiles, colours, request paths and attributes."""
