"""Pack terms into a single delimited string to reduce shuffle size.

Spark stores an offset, a length and padding for every field, which for short values exceed the data
itself. Packing is lossless: terms that cannot be encoded as one string are left unpacked.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from specimill.functions.sql import with_columns, quoted, struct_of
from specimill.functions.text import null_if_empty

_SEPARATOR = quoted("\N{INFORMATION SEPARATOR ONE}")


def pack_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a map or struct of strings with a ``(text, whole)`` struct.

    ``text`` holds the packed string. If the value cannot be packed, ``whole`` holds it instead.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, MapType):
        cells = f"concat(map_keys({column}), map_values({column}))"
        is_packable = "size(_cells) > 0 AND array_contains(_cells, '') IS FALSE"
    else:
        cells = f"array({', '.join(f'{column}.`{name}`' for name in data_type.names)})"
        is_packable = f"{column} IS NOT NULL AND array_contains(_cells, '') IS NOT TRUE"
    df = with_columns(
        with_columns(df, _cells=cells), _text=f"array_join(_cells, {_SEPARATOR}, '')"
    )
    is_splittable = (
        f"NOT contains(concat_ws('', _cells), {_SEPARATOR}) AND is_valid_utf8(_text)"
    )
    packed = struct_of(text="_text", whole="NULL")
    fallback = struct_of(text="NULL", whole=column)
    pack_expr = f"if({is_packable} AND {is_splittable}, {packed}, {fallback})"
    return with_columns(df, **{column: pack_expr}).drop("_cells", "_text")


def unpacked(df: DataFrame, column: str) -> DataFrame:
    """Restore a column packed by ``pack_column`` to its original map or struct."""
    data_type = df.schema[column].dataType["whole"].dataType
    if isinstance(data_type, MapType):
        num_keys = "shiftright(size(_cells), 1)"
        terms = f"map_from_arrays(slice(_cells, 1, {num_keys}), slice(_cells, {num_keys} + 1, {num_keys}))"
    else:
        terms = struct_of(
            **{
                name: null_if_empty(f"_cells[{i}]")
                for i, name in enumerate(data_type.names)
            }
        )
    df = with_columns(df, _cells=f"split({column}.text, {_SEPARATOR})")
    return with_columns(
        df, **{column: f"if(_cells IS NULL, {column}.whole, {terms})"}
    ).drop("_cells")
