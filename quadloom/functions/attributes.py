"""Column functions for parsing the JSON attributes of a stored level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadloom.functions.grid import as_column
from quadloom.schema import EXTENT_SCHEMA

HEADER_SCHEMA = "struct<format:string,key_type:string,value_type:string,path:string>"
METADATA = (
    f"struct<crs:string,cell_type:string,tile_size:int,band_count:int,extent:{EXTENT_SCHEMA},"
    "col_min:bigint,col_max:bigint,row_min:bigint,row_max:bigint>"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is exactly one complete JSON object; false for null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed both as the sole element of an array and as a field value; both succeed only without it.
    """
    text = as_column(text)
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    is_valid_field = F.from_json(
        wrapped_json, "map<string,string>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (F.size(parsed_array) == 1) & is_valid_field,
        F.lit(False),
    )


def parse_attribute(text: Column | str, schema: str) -> Column:
    """Parse a JSON object with ``schema``. Truncated JSON returns null, not a partial result."""
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))
