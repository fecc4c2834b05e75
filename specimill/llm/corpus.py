"""Helpers for adding result columns to a corpus while preserving its existing columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from specimill.functions.sql import with_columns
from specimill.llm.arrays import slice_by_weight

TEXT = "coalesce(make_valid_utf8(text), '')"

# Document join and sort key that handles null and duplicate ids. Its type exactly matches the
# materialized key; otherwise joins would add a cast and lose the existing partitioning.
DOCUMENT_KEY = """CAST(struct(doc_id IS NULL, doc_id, xxhash64(text))
    AS STRUCT<unnumbered: BOOLEAN, doc_id: BIGINT, content: BIGINT>)"""

# Sized so that a block's per-character or per-word arrays fit in the CPU cache.
BLOCK_BYTES = 512 << 10

# Per-row overhead, so that empty texts also count toward the block size.
_ROW_BYTES = 128


def split_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split texts into blocks of bounded size. An oversized text gets its own block."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_weight(sizes.to_numpy() + _ROW_BYTES, block_bytes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so no group spans batches. Each group must fit in memory."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def map_text_blocks(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    input_expr: str = TEXT,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to text blocks in an Arrow UDF. It must return one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in split_into_blocks(texts, block_bytes):
                yield function(texts[block]).cast(arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        F.expr(input_expr)
    )


def unique_column_name(existing_columns: Iterable[str], base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    name = f"_{base_name}"
    lowercase_names = {column.lower() for column in existing_columns}
    while name in lowercase_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(docs.columns, "fields")
    with_struct = docs.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def with_lookup_columns(
    docs: DataFrame, lookup: DataFrame, key: str = DOCUMENT_KEY, **columns: str
) -> DataFrame:
    """Add columns by left joining a key-value lookup table with unique keys.

    In the expressions, ``{found}`` is the value for the row's ``key``, or null if unmatched.
    """
    key_column = unique_column_name(docs.columns, "key")
    value_column = unique_column_name(docs.columns, "found")
    keyed = docs.withColumn(key_column, F.expr(key))
    joined = keyed.join(lookup.toDF(key_column, value_column), key_column, "left")
    resolved_exprs = {
        name: sql.replace("{found}", value_column) for name, sql in columns.items()
    }
    return with_columns(joined, **resolved_exprs).drop(key_column, value_column)
