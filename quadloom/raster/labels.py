"""Connected-component labeling for a single tile or a bounded subgraph."""

from __future__ import annotations

import numpy as np


def find_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given undirected ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def label_regions(band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the 4-connected regions of equal value.

    Returns each cell's region label (-1 for missing cells) and the flat index of each region's
    first cell. Labels are assigned in row-major order of those first cells.
    """
    valid = ~np.isnan(band)
    is_run_start = valid.copy()
    is_run_start[:, 1:] &= band[:, 1:] != band[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.where(valid, is_run_start.cumsum().reshape(band.shape) - 1, -1)
    connected = (band[1:] == band[:-1]) & (is_run_start[1:] | is_run_start[:-1])
    root = find_connected_components(
        len(run_starts), run_ids[1:][connected], run_ids[:-1][connected]
    )
    is_root = root == np.arange(len(root))
    run_labels = np.append((is_root.cumsum() - 1)[root], -1)
    return run_labels[run_ids], run_starts[is_root]
