"""Schemas, key columns and grid constants shared across the library."""

EXTENT_SCHEMA = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"

# Tiles have two formats, and every function that takes a tile accepts both. The array format is
# easy to exchange and to query in SQL. The packed format is what operators return, shuffle and
# store: it holds only the non-missing cells, losslessly downcast to a compact dtype.
ARRAY_TILE_SCHEMA = (
    "struct<cols:int,rows:int,cell_type:string,bands:array<array<double>>>"
)
PACKED_TILE_SCHEMA = (
    "struct<cols:int,rows:int,cell_type:string,band_count:int,cells:binary>"
)

# Provenance of a merged tile: the source fragment of each cell. See ``raster.fragment``.
ORIGIN_SCHEMA = "struct<ranks:array<array<bigint>>,floor:array<bigint>,owners:binary>"

LEVEL_KEY = ["layer", "zoom"]
TILE_KEY = ["layer", "zoom", "tile_col", "tile_row"]
TILE_KEY_SCHEMA = "layer string, zoom int, tile_col int, tile_row int"
CHUNK_KEY = ["source_id", "chunk_col", "chunk_row"]
KEY_BOUNDS = ["col_min", "col_max", "row_min", "row_max"]

INTEGER_TYPES = ("int8", "uint8", "int16", "uint16", "int32")
CELL_TYPES = (*INTEGER_TYPES, "float32", "float64")
RESAMPLE_METHODS = ("nearest", "bilinear")

WEB_MERCATOR = "EPSG:3857"
LON_LAT = "EPSG:4326"
EARTH_RADIUS = 6378137.0
HALF_WORLD_METRES = 20037508.342789244
MAX_ZOOM = 30
TILE_SIZE = 256

# Coordinates within this fraction of a cell or tile from an edge are treated as on the edge.
EDGE_TOLERANCE = 1e-6
