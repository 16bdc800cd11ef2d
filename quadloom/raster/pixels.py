"""Render tile cells as RGBA pixels.

Pixels are a uint8 array of shape (channels, rows, columns), in RGBA order. A packed colour
is red * 2^24 + green * 2^16 + blue * 2^8 + alpha, so 0 is transparent black.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_CHANNEL_SHIFTS = (24, 16, 8, 0)

# Cell values in ascending order, and the packed colour for each value.
Palette = tuple[Sequence[int], Sequence[int]]


def to_channel_levels(cells: np.ndarray) -> np.ndarray:
    """Truncate and clamp cells to 0..255, mapping missing cells to 0."""
    return np.fmin(np.fmax(cells, 0), 255).astype(np.uint8)


def render_grey(band: np.ndarray) -> np.ndarray:
    """Render a band as opaque greyscale, with missing cells transparent."""
    grey = to_channel_levels(band)
    return np.stack([grey, grey, grey, ~np.isnan(band) * np.uint8(255)])


def render_true_color(cells: np.ndarray) -> np.ndarray:
    """Render bands 0 to 2 as RGB and band 3 as alpha.

    Without an alpha band, a pixel is opaque if any of its bands has a value.
    """
    if len(cells) > 3:
        return to_channel_levels(cells[:4])
    alpha = ~np.isnan(cells).all(axis=0, keepdims=True) * np.uint8(255)
    return np.concatenate([to_channel_levels(cells), alpha])


def lookup_palette_colors(
    band: np.ndarray, palette: Palette
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's packed colour (0 if not in the palette) and a mask of the matched cells."""
    values = np.append(np.asarray(palette[0], np.float64), np.nan)
    colors = np.append(np.asarray(palette[1], np.uint32), np.uint32(0))
    if 1 < len(values) and values[-2] - values[0] < band.size:
        # A lookup table over the palette's range is cheaper than a binary search per cell.
        lookup_table = np.searchsorted(
            values[:-1], np.arange(values[0], values[-2] + 1)
        )
        offsets = np.fmin(np.fmax(band - values[0], 0), len(lookup_table) - 1)
        palette_indexes = lookup_table.take(offsets.astype(np.intp))
    else:
        palette_indexes = np.searchsorted(values[:-1], band)
    matched = values.take(palette_indexes) == band
    return colors.take(palette_indexes) * matched, matched


def render_pixels(cells: np.ndarray, palette: Palette | None) -> np.ndarray:
    """Render band 0 with the palette if given; otherwise use true colour or greyscale by band count."""
    if palette is not None:
        return unpack_colors(lookup_palette_colors(cells[0], palette)[0])
    return render_true_color(cells) if len(cells) >= 3 else render_grey(cells[0])


def pack_colors(pixels: np.ndarray) -> np.ndarray:
    return sum(
        channel.astype(np.uint32) << shift
        for channel, shift in zip(pixels, _CHANNEL_SHIFTS)
    )


def unpack_colors(colors: np.ndarray) -> np.ndarray:
    return np.stack([(colors >> shift).astype(np.uint8) for shift in _CHANNEL_SHIFTS])


def compute_pixel_checksums(
    pixels: np.ndarray, image_width: int, x: int = 0, y: int = 0
) -> dict[str, int]:
    """Compute exact checksums for a block of pixels at offset (``x``, ``y``) in an image.

    The weighted sums multiply each pixel by its 1-based row-major position, so they detect flips
    and shifts. Checksums are additive: summing them over all blocks gives those of the full image.
    """
    column_sums = pixels.sum(axis=1, dtype=np.int64)
    row_sums = pixels.sum(axis=2, dtype=np.int64)
    channel_sums = row_sums.sum(axis=1).tolist()
    x_weighted = (column_sums @ np.arange(x + 1, x + 1 + pixels.shape[2])).tolist()
    y_weighted = (row_sums @ np.arange(y, y + pixels.shape[1])).tolist()
    weighted_sums = [
        x_sum + image_width * y_sum for x_sum, y_sum in zip(x_weighted, y_weighted)
    ]
    return {
        "red_sum": channel_sums[0],
        "green_sum": channel_sums[1],
        "blue_sum": channel_sums[2],
        "rgb_weighted": sum(weighted_sums[:3]),
        "color_sum": sum(
            total << shift for total, shift in zip(channel_sums, _CHANNEL_SHIFTS)
        ),
        "color_weighted": sum(
            total << shift for total, shift in zip(weighted_sums, _CHANNEL_SHIFTS)
        ),
    }
