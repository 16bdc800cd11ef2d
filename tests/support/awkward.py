"""Small tables of edge-case rows. All content, including the corrupted bytes, is synthetic."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cache

import numpy as np

from tests.support.brute_force import H, unproject_to_lon_lat
from tests.support.rows import START_TIME, make_chunk_rows, make_extent, tile_row
from tests.support.tiff_builder import Tiff


@dataclass(frozen=True)
class Layer:
    name: str
    cell_type: str
    bands: int
    size: int
    zoom: int
    col: int
    row: int
    values: tuple[float, float]

    @property
    def span(self) -> float:
        return 2 * H / 2**self.zoom

    @property
    def corner(self) -> tuple[float, float]:
        return -H + self.col * self.span, H - self.row * self.span


# Covers names that are problematic in paths and partition values, tile sizes that can be halved
# only once, and positions at the corners of the world extent.
TEST_LAYERS = [
    Layer("classes", "uint8", 1, 4, 20, 2**19 - 3, 2**19 - 2, (0, 3)),
    Layer("a b+ç=1%", "float32", 3, 6, 19, 2**19 - 6, 0, (-40, 300)),
    Layer("", "int16", 2, 2, 3, 0, 3, (-900, 900)),
    Layer("007", "uint8", 4, 8, 19, 0, 2**19 - 5, (0, 256)),
    Layer("codes", "int32", 1, 16, 18, 1234, 4321, (2e9, 2e9 + 40)),
    Layer("depth", "float64", 1, 8, 19, 77777, 88888, (-1e-3, 1e-3)),
]

MALFORMED_TILES = [
    None,
    {"cols": None, "rows": 2, "cell_type": "uint8", "bands": [[1, 2]]},
    {"cols": -1, "rows": -2, "cell_type": "uint8", "bands": [[1, 2]]},
    {"cols": 2**31 - 1, "rows": 2**31 - 1, "cell_type": "uint8", "bands": [[1]]},
    {"cols": 1, "rows": 2, "cell_type": "UINT8", "bands": [[1, 2]]},
    {"cols": 1, "rows": 2, "cell_type": None, "bands": [[1, 2]]},
    {"cols": 1, "rows": 2, "cell_type": "uint8", "bands": None},
    {"cols": 1, "rows": 2, "cell_type": "uint8", "bands": []},
    {"cols": 1, "rows": 2, "cell_type": "uint8", "bands": [[1, 2], None]},
    {"cols": 1, "rows": 2, "cell_type": "uint8", "bands": [[1, 2], [1], [1, 2, 3]]},
]
INVALID_EXTENTS = [
    None,
    make_extent(None, 0, 1, 1),
    make_extent(0, 0, math.nan, 1),
    make_extent(0, -math.inf, 1, 1),
    make_extent(1, 0, 0, 1),
    make_extent(0, 1, 1, 1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = np.random.default_rng(seed)
    chunks = _generate_chunks(rng)
    tiles = _generate_tiles(rng)
    base_tables = {
        "raster_chunks": chunks,
        "layer_tiles": tiles,
        "tile_updates": _generate_updates(rng),
        "tile_requests": _generate_requests(rng),
        "ground_points": _generate_points(rng, chunks),
    }
    skewed_tables = {
        name: _add_skewed_duplicates(rng, rows) for name, rows in base_tables.items()
    }
    return skewed_tables | {
        "geotiff_files": [file.row() for file in delivery()],
        "query_areas": _generate_areas(rng),
        "catalog_attributes": _generate_attributes(),
        "layer_palettes": [
            {"layer": layer, "value": value, "rgba": rgba}
            for layer in ("classes", "codes", "depth", "unused")
            for value, rgba in (
                (0, 0xFF00FF00),
                (1, 0xC86432FF),
                (2_000_000_007, 0x01020380),
            )
        ],
        "ingest_settings": INGEST_SETTINGS,
    }


def _add_skewed_duplicates(rng, rows: list[dict]) -> list[dict]:
    """Duplicate every fifth row, repeat one row to fill a third of the table, and shuffle."""
    rows = rows + rows[::5] + [rows[1]] * (len(rows) * 3 // 5)
    return [rows[index] for index in rng.permutation(len(rows))]


def _generate_cells(
    rng, layer: Layer, rows: int, cols: int, missing_rate: float = 0.15
) -> np.ndarray:
    cells = rng.uniform(*layer.values, (layer.bands, rows, cols))
    cells = cells.astype(layer.cell_type).astype(float)
    missing_mask = rng.random(cells.shape) < missing_rate
    cells[missing_mask] = rng.choice(
        [np.nan, np.nan, np.inf, -np.inf], missing_mask.sum()
    )
    if layer.values[0] <= 0 and missing_rate < 1:
        cells[rng.random(cells.shape) < 0.05] = -0.0
    return cells


def _generate_tiles(rng) -> list[dict]:
    rows = []
    for layer in TEST_LAYERS:
        for zoom_delta in (0, 2, layer.zoom - 14, layer.zoom - 15):
            for j, i in np.ndindex(*((5, 6) if zoom_delta == 0 else (2, 3))):
                key = (
                    layer.name,
                    layer.zoom - zoom_delta,
                    (layer.col >> abs(zoom_delta)) + i,
                    (layer.row >> abs(zoom_delta)) + j,
                )
                if (
                    zoom_delta >= 0
                    and max(key[2:]) < 2 ** key[1]
                    and rng.random() < 0.7
                ):
                    missing_rate = rng.choice(
                        [0, 0.1, 0.6, 1], p=[0.3, 0.4, 0.15, 0.15]
                    )
                    cells = _generate_cells(
                        rng, layer, layer.size, layer.size, missing_rate
                    )
                    rows.append(tile_row(*key, cells, layer.cell_type))
    rows.append(tile_row("blank", 2, 1, 1, np.full((2, 2), np.nan)))
    rows.append(tile_row("world", 0, 0, 0, [[1, 2], [3, None]]))
    rows.append(
        tile_row(
            "basemap_rgb",
            15,
            18310,
            11204,
            _generate_cells(rng, TEST_LAYERS[1], 4, 4),
            "float32",
        )
    )
    malformed = enumerate(MALFORMED_TILES)
    return rows + [
        tile_row("classes", 14 + i, 5, 5, None) | {"tile": tile}
        for i, tile in malformed
    ]


def _generate_chunks(rng) -> list[dict]:
    images = []
    for layer in TEST_LAYERS:
        for cell_size in (2 * H / 2**23, 3.1, 9.7):
            corner = np.add(
                layer.corner, rng.uniform(-60, 60, 2) * (cell_size != 2 * H / 2**23)
            )
            images.append((layer, "EPSG:3857", tuple(corner), cell_size))
    images += [
        (TEST_LAYERS[1], "EPSG:3857", (H - 40.1, H + 20.3), 5.0),
        (replace(TEST_LAYERS[0], name="beyond"), "EPSG:3857", (H + 500, 0), 5.0),
        (TEST_LAYERS[1], "EPSG:4326", (116.4, 39.9), 0.00005),
        (TEST_LAYERS[3], "EPSG:4326", (179.9996, -16.5), 0.00004),
        (TEST_LAYERS[3], "EPSG:32720", (219598.0, 6394444.0), 4.0),
        (TEST_LAYERS[5], "EPSG:32660", (833900.0, 1000.0), 6.0),
        (TEST_LAYERS[2], "EPSG:32601", (400000.0, 7000000.0), 11.0),
        (TEST_LAYERS[0], "EPSG:3035", (3962799.45, 2999718.85), 5.0),
        (TEST_LAYERS[0], "EPSG:32661", (2e6, 2e6), 5.0),
        (TEST_LAYERS[0], "EPSG:4326\n", (10, 10), 0.0001),
        (TEST_LAYERS[0], None, (0, 0), 5.0),
    ]
    rows = []
    for source_id, (layer, crs, corner, cell_size) in zip(
        rng.permutation(len(images)), images
    ):
        cells = _generate_cells(rng, layer, *rng.integers(14, 30, 2))
        nodata = rng.choice([None, 0.0, math.nan])
        columns = {
            "source_id": int(source_id) * 2**40 - 5,
            "layer": layer.name,
            "nodata": nodata,
        }
        chunk_size = int(rng.choice([3, 7, 13]))
        for chunk in make_chunk_rows(
            cells, chunk_size, corner, cell_size, layer.cell_type, crs=crs, **columns
        ):
            random_value = rng.random()
            if random_value < 0.04:
                chunk["tile"] = rng.choice(MALFORMED_TILES)
            elif random_value < 0.08:
                chunk["extent"] = rng.choice(INVALID_EXTENTS)
            if random_value < 0.97:
                rows.append(
                    chunk
                    | {"decoded_at": START_TIME + timedelta(hours=rng.uniform(0, 99))}
                )
    rows += make_chunk_rows(np.array([[[7.0]]]), 4, source_id=1, layer="classes")
    return rows + make_chunk_rows(np.ones((1, 2, 2)), 4, source_id=2, tile=None)


def _generate_updates(rng) -> list[dict]:
    rows = []
    for update_id in range(-20, 240):
        layer = TEST_LAYERS[rng.choice([0, 0, 1, 3, 5])]
        zoom_delta = int(rng.choice([0, layer.zoom - 15]))
        max_index = 2 ** (layer.zoom - zoom_delta) - 1
        tile_coords = (
            min((coord >> zoom_delta) + int(rng.integers(4)), max_index)
            for coord in (layer.col, layer.row)
        )
        kind = rng.choice(
            ["put", "patch", "delete", "PUT", None], p=[0.2, 0.56, 0.2, 0.02, 0.02]
        )
        cells = _generate_cells(
            rng, layer, layer.size, layer.size, rng.choice([0.3, 0.8, 1])
        )
        row = tile_row(
            layer.name, layer.zoom - zoom_delta, *tile_coords, cells, layer.cell_type
        )
        if rng.random() < (0.7 if kind == "delete" else 0.08):
            row["tile"] = rng.choice(MALFORMED_TILES)
        issued_at = START_TIME + timedelta(
            days=int(rng.integers(3)), microseconds=int(rng.integers(2))
        )
        rows.append(
            row | {"update_id": update_id, "kind": kind, "issued_at": issued_at}
        )
    delete_fields = {"update_id": 999, "kind": "delete", "issued_at": START_TIME}
    return [*rows, tile_row("basemap_rgb", 15, 18310, 11204, None) | delete_fields]


def _generate_requests(rng) -> list[dict]:
    requests = []
    for _ in range(400):
        layer = TEST_LAYERS[rng.integers(len(TEST_LAYERS))]
        zoom = int(
            np.clip(
                layer.zoom + rng.choice([0, 0, 0, 0, -30, -9, -4, -2, 1, 30]), 0, 30
            )
        )
        col, row = (
            int((coord + rng.uniform(0, 6)) * 2.0 ** (zoom - layer.zoom))
            for coord in (layer.col, layer.row)
        )
        name = rng.choice(
            [layer.name, layer.name.upper() + " ", None], p=[0.9, 0.05, 0.05]
        )
        requests.append(
            (
                name,
                f"/tms/{zoom:03}/{row}/{col}{rng.choice(['', '.png', '/7', chr(10)])}",
            )
        )
    edge_case_paths = [
        None,
        "",
        "/tilelayout",
        "/tilelayout/",
        "/tms/1/1",
        "/tms/-1/0/0",
        "/tms/１/0/0",
    ]
    edge_case_paths += [
        "/tms/31/0/0",
        "/tms/2147483647/0/0",
        "/tms/30/2147483647/2147483647",
        "/TMS/0/0/0",
    ]
    edge_case_paths += [
        "/tms/0/0/2147483648",
        f"/tms/{'0' * 50}/0/0",
        "\n/tms/0/0/0",
        "/tms/30/5/1073741823",
    ]
    requests += [
        (name, path) for name in ("world", "beyond") for path in edge_case_paths
    ]
    return [
        {
            "request_id": index,
            "requested_at": (
                None
                if index % 37 == 0
                else START_TIME + timedelta(hours=rng.uniform(0, 30))
            ),
            "viewer_id": None if layer == "codes" else int(rng.integers(40)),
            "layer": layer,
            "path": path,
        }
        for index, (layer, path) in enumerate(requests)
    ]


def _generate_areas(rng) -> list[dict]:
    areas = []
    for layer in TEST_LAYERS:
        (x, y), span = layer.corner, layer.span
        extents = [
            make_extent(x + span, y - 3 * span, x + 2 * span, y),
            make_extent(-3e7, -3e7, 3e7, 3e7),
        ]
        for max_tiles_per_side in (0.02, 2, 2, 6, 6):
            west = x + rng.uniform(-1, 3) * span
            north = y - rng.uniform(-1, 2) * span
            width, height = rng.uniform(0.5, 1, 2) * max_tiles_per_side * span
            extents.append(make_extent(west, north - height, west + width, north))
        areas += [(layer.name, layer.zoom, extent) for extent in extents + extents[-1:]]
    valid_extent = make_extent(-5, -5, 5, 5)
    areas += [("classes", 20, extent) for extent in INVALID_EXTENTS]
    areas += [("classes", zoom, valid_extent) for zoom in (None, -1, 31, 7)] + [
        (None, 20, valid_extent)
    ]
    areas += [
        ("classes", zoom, make_extent(-1e300, -1e300, 1e300, 1e300))
        for zoom in (20, 30)
    ]
    areas += [
        ("world", 0, make_extent(3e7, 0, 4e7, 1)),
        ("world", 0, make_extent(-1e300, 0, -1e299, 1)),
    ]
    columns = ("area_id", "layer", "zoom", "extent")
    return [dict(zip(columns, (index, *area))) for index, area in enumerate(areas)]


def _generate_points(rng, chunks: list[dict]) -> list[dict]:
    points = [
        ("classes", None, 0),
        ("classes", math.nan, 0),
        ("classes", 0, 86),
        ("nowhere", 1, 1),
    ]
    for chunk in chunks:
        is_supported_crs = chunk["crs"] in (
            "EPSG:3857",
            "EPSG:4326",
            "EPSG:32720",
            "EPSG:32660",
            "EPSG:32601",
        )
        if is_supported_crs and chunk["extent"] not in INVALID_EXTENTS:
            xmin, ymin, xmax, ymax = chunk["extent"].values()
            lon, lat = unproject_to_lon_lat(
                chunk["crs"], rng.uniform(xmin, xmax), rng.uniform(ymin, ymax)
            )
            points.append((chunk["layer"], (lon + 180) % 360 - 180, lat))
    labels = [None, "water", "crop"]
    return [
        {
            "point_id": index,
            "layer": layer,
            "lon": lon,
            "lat": lat,
            "label": labels[index % 3],
        }
        for index, (layer, lon, lat) in enumerate(points[::-1])
    ]


def _generate_attributes() -> list[dict]:
    header = json.dumps(
        {"value_type": "tile", "key_type": "spatial", "path": "a/é"}, indent=1
    )
    bounds = {
        "col_min": 2**19 - 2,
        "col_max": 2**19,
        "row_min": 2**19 - 2,
        "row_max": 2**19 + 1,
    }
    metadata = json.dumps(
        {"crs": "EPSG:3857", "cell_type": "int8", "tile_size": 4} | bounds
    )
    invalid_headers = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        header[:-3],
        header + " x",
        header + "]",
    ]
    invalid_headers += [
        f"{header},{header}",
        header + "}",
        "{'path': 'x'}",
        header + ',"a":1',
    ]
    rows = [
        ("unreadable", zoom, "header", text)
        for zoom, text in enumerate(invalid_headers)
    ]
    rows += [
        ("classes", 14, name, header)
        for name in ("header", "Header", "éa", "z", "\U0001f5fa", "ｚ")
    ]
    rows += [("classes", zoom, "metadata", metadata) for zoom in (14, 20, 25)]
    rows += [("007", 19, "metadata", metadata[:-1]), ("007", 14, "header", " {} ")]
    rows += [("codes", 18, "metadata", '{"col_min": 0, "col_max": 9999, "row_min": 0}')]
    return [dict(zip(("layer", "zoom", "name", "value"), row)) for row in rows]


INGEST_SETTINGS = [
    {"layer": "grey"},
    {
        "layer": "a b+ç=1%",
        "resample": " Nearest ",
        "tile_size": 24,
        "cell_type": "UINT8",
        "nodata": 7,
    },
    {
        "layer": "mixed",
        "tile_size": 64,
        "max_zoom": 14,
        "cell_type": "float32",
        "nodata": math.nan,
    },
    {
        "layer": "",
        "pyramid": False,
        "max_zoom": 16,
        "cell_type": "int16",
        "tile_size": 1024,
    },
    {"layer": "broken"},
    {"layer": "edge", "tile_size": 255},
    {"layer": "misspelt", "resample": "bilnear"},
    {"layer": "too fine", "max_zoom": 31},
    {"layer": "odd type", "cell_type": "int24"},
]

METADATA_XML = (
    '<Metadata><Item name="A">first</Item><Item name="A"> haze &amp; caf&#233; 航\n</Item>'
    '<Item name="a"/><Item name="A" sample="0">red</Item><Item name="L" sample="2">'
    + "long " * 9000
    + "</Item><Item>nameless</Item></Metadata>"
)


@dataclass
class InputFile:
    file_id: int
    layer: str
    status: str
    content: bytes | None
    tiff: Tiff | None

    def row(self) -> dict:
        modified_at = START_TIME + timedelta(hours=self.file_id * 7 % 11)
        file_metadata = {
            "path": f"../in/航 {self.file_id % 5}.tif",
            "modified_at": modified_at,
        }
        return {
            "file_id": self.file_id,
            "layer": self.layer,
            "content": self.content,
        } | file_metadata


@cache
def delivery() -> list[InputFile]:
    """Build a variety of valid input files, some overlapping, plus one file per failure mode."""
    rng = np.random.default_rng(2)

    def random_samples(
        shape: tuple, cell_type: str = "uint8", low: float = 0, high: float = 256
    ):
        samples = rng.uniform(low, high, shape).astype(cell_type)
        samples[rng.random(shape) < 0.1] = 0
        return samples

    cell_size = 2 * H / 2**23
    color_map = [(v, 255 - v, 3 * v % 256) for v in range(256)]
    grey_tiff = Tiff(
        random_samples((1, 31, 45)),
        -80.2,
        70.9,
        compression=8,
        nodata=255,
        xml=METADATA_XML,
    )
    overviews = [
        random_samples((3, 5, 6)),
        random_samples((3, 12, 13)),
        random_samples((3, 11, 13)),
        random_samples((3, 11, 13)),
    ]
    float_samples = random_samples((1, 20, 22), "float32", -50, 400)
    float_samples[0, 3, 3:6] = np.nan, np.inf, -9999
    valid_tiffs = [
        ("grey", grey_tiff),
        (
            "grey",
            Tiff(
                random_samples((1, 20, 20)),
                -7 * cell_size,
                9 * cell_size,
                cell_size,
                cell_size,
                compression=5,
                tile=16,
            ),
        ),
        (
            "grey",
            Tiff(
                random_samples((1, 3, 300)),
                -700.4,
                12.3,
                4.0,
                7.0,
                color_map=color_map,
                color_space=3,
            ),
        ),
        (
            "grey",
            Tiff(
                np.full((1, 1, 1), 200, "uint8"), 500.1, 500.1, 13, 13, xml="<a><Item"
            ),
        ),
        (
            "grey",
            Tiff(np.zeros((1, 4, 4), "uint8"), 9000.5, 9000.5, nodata=0, color_space=8),
        ),
        ("a b+ç=1%", grey_tiff),
        (
            "a b+ç=1%",
            Tiff(
                random_samples((3, 23, 27)),
                116.4,
                39.9,
                5e-5,
                4e-5,
                4326,
                9,
                overviews=overviews,
                planar=True,
            ),
        ),
        (
            "mixed",
            Tiff(
                float_samples,
                219600,
                6394444,
                4,
                4,
                32720,
                -9999,
                "matrix",
                compression=8,
                predictor=3,
            ),
        ),
        (
            "mixed",
            Tiff(
                random_samples((4, 18, 25), "int16", -99, 999),
                219630,
                6394430,
                6,
                6,
                32720,
                big=True,
                order=">",
            ),
        ),
        (
            "",
            Tiff(
                random_samples((1, 9, 14), "int32", 0, 1e5),
                placement="inner tie",
                cell_centres=True,
            ),
        ),
        (
            "edge",
            Tiff(
                random_samples((1, 12, 30), "uint16", 0, 6e4),
                833900,
                1000,
                6,
                6,
                32660,
                compression=32773,
            ),
        ),
        (
            "edge",
            Tiff(random_samples((1, 12, 12), "int8", -128, 128), H - 30.2, H + 20.6),
        ),
    ]
    valid_bytes = grey_tiff.encode()
    invalid_tiffs = [
        ("not_placed", replace(grey_tiff, placement=None, epsg=None)),
        ("not_placed", replace(grey_tiff, placement="rotated")),
        ("not_placed", replace(grey_tiff, cell_height=-5.0)),
        ("unknown_crs", replace(grey_tiff, epsg=3035, compression=7)),
        ("unknown_crs", replace(grey_tiff, epsg=32767)),
        ("unsupported", replace(grey_tiff, compression=50000)),
        ("unsupported", replace(grey_tiff, samples=grey_tiff.samples.astype("uint32"))),
        ("bad_pixels", replace(grey_tiff, garbled_image=0)),
        (
            "bad_pixels",
            replace(
                grey_tiff,
                garbled_image=1,
                overviews=[random_samples((1, 8, 8))],
                compression=5,
            ),
        ),
    ]
    unreadable_files = [
        ("not_tiff", content)
        for content in (None, b"", valid_bytes[:7], b"<html>no image</html>")
    ]
    unreadable_files += [
        ("malformed", content)
        for content in (valid_bytes[:8], valid_bytes[:-9], b"II*\0\0\0\0\0")
    ]
    files = [
        ("broken", status, tiff.encode(), tiff) for status, tiff in invalid_tiffs[:7]
    ]
    files += [
        ("grey", status, tiff.encode(), tiff) for status, tiff in invalid_tiffs[7:]
    ]
    files += [(layer, "ok", tiff.encode(), tiff) for layer, tiff in valid_tiffs]
    files += [("broken", status, content, None) for status, content in unreadable_files]
    return [InputFile(2**40 + index, *file) for index, file in enumerate(files)]


def get_valid_input_files() -> list[InputFile]:
    return [file for file in delivery() if file.status == "ok"]
