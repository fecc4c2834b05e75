"""Helpers for running Python generators in Spark tasks, using Arrow for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_BATCH_ROWS = 4096

# Batch size for large values, such as whole files or descriptors.
SMALL_BATCH_ROWS = 64


def chunks(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition's rows, producing any number of output rows."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for chunk in chunks(results, batch_rows):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def map_arrays(
    input_expr: str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
) -> Column:
    """Build a column by applying ``func`` to each partition's Arrow arrays, one result per row.

    Only ``input_expr`` is sent to Python. The generator may be stateful or write files, so the UDF
    is marked nondeterministic to stop the optimizer from reordering or duplicating it.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)

    return F.arrow_udf(map_batches, DataType.fromDDL(result_type)).asNondeterministic()(
        F.expr(input_expr)
    )


def map_values(
    input_expr: str,
    func: Callable[[Iterator], Iterable],
    result_type: str,
    batch_rows: int = _BATCH_ROWS,
) -> Column:
    """Like ``map_arrays``, but iterate over individual values that are expensive to process.

    At most ``batch_rows`` inputs and ``batch_rows`` results are held as Python objects at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            b.slice(n, batch_rows)
            for b in batches
            for n in range(0, len(b), batch_rows)
        )
        results = func(
            value for batch_slice in slices for value in batch_slice.to_pylist()
        )
        return (pa.array(chunk, arrow_type) for chunk in chunks(results, batch_rows))

    return map_arrays(input_expr, map_batches, result_type)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows with equal keys into batch slices, like ``itertools.groupby``.

    Keys must not be null.
    """

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys
            ]
            starts = np.flatnonzero(np.logical_or.reduce(key_changes)) + 1
            for start, end in pairwise([0, *starts.tolist(), len(batch)]):
                yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def join_lines(lines: pa.Array) -> pa.Array:
    """Join the lines with newlines and return the result as a single-element array."""
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return pc.binary_join(list_array, pa.scalar("\n", lines.type))
