"""Cogroup and merge separately computed or stored inputs by record id."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.functions.text import is_filled
from specimill.runtime.sizing import (
    repartition_by_keys,
    fits_broadcast,
    likely_hot_groups,
    is_small_input,
)
from specimill.runtime.workspace import materialize

# Estimated broadcast size of one id hash.
_HASH_BYTES = 64


def key_by_id(
    rows: DataFrame, name: str, columns: Sequence[str] | None = None, key: str = "id"
) -> DataFrame:
    """Return ``(id, <name>)``, where the value is a struct of ``columns`` or the ``name`` column.

    The ``name`` column is used when ``columns`` is None. Rows with a blank key are dropped.
    """
    value = name if columns is None else f"struct({', '.join(columns)})"
    return rows.filter(is_filled(key)).selectExpr(f"{key} AS id", f"{value} AS {name}")


def union_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union keyed inputs by name, with nulls in the columns that belong to other inputs."""
    names = [rows.columns[1].lower() for rows in inputs]
    if len(set(names)) != len(names):
        raise ValueError(f"inputs need different names, not {names}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)


def cogroup_by_id(*inputs: DataFrame) -> DataFrame:
    """Return one row per id in any ``key_by_id`` input, with an array of each input's values.

    Inputs share one shuffle, with no join fan-out. Duplicate values of hot ids are pre-aggregated
    into counts, unless the inputs are so small that skew detection would cost more than it saves.
    """
    unioned = union_inputs(inputs)
    if (
        is_small_input(inputs)
        or (hot_keys := likely_hot_groups(unioned, ["id"])).isEmpty()
    ):
        return collect_inputs_by_id(unioned)
    value_counts = _collect_value_counts(_preaggregate_hot_keys(unioned, hot_keys))
    expand_counts = (
        "flatten(transform({}, v -> array_repeat(v.value, int(v.copies))))".format
    )
    return value_counts.select(
        "id",
        *aliased_columns(
            **{name: expand_counts(name) for name in value_counts.columns[1:]}
        ),
    )


def cogroup_with_counts(*inputs: DataFrame) -> DataFrame:
    """Cogroup like ``cogroup_by_id``, returning values as ``(value, copies)`` structs.

    Values of non-hot ids are shuffled once and listed individually. Duplicate values of hot ids
    are counted map-side, so a placeholder id on a third of all rows sends only its distinct values
    to a single task.
    """
    unioned = union_inputs(inputs)
    hot_keys = likely_hot_groups(unioned, ["id"])
    if hot_keys.isEmpty():
        return _collect_value_counts(with_columns(unioned, _copies="1L"))
    return _collect_value_counts(_preaggregate_hot_keys(unioned, hot_keys))


def _preaggregate_hot_keys(unioned: DataFrame, hot_keys: DataFrame) -> DataFrame:
    hot_keys = materialize(
        hot_keys.select(*aliased_columns(_hash="xxhash64(id)")), "hot-ids"
    )
    hot_keys = (
        hot_keys.hint("broadcast")
        if fits_broadcast(hot_keys, str(_HASH_BYTES))
        else hot_keys
    )
    is_hot = F.expr("xxhash64(id) = _hash")
    names = unioned.columns[1:]
    values = f"struct({', '.join(names)})"
    # Grouping normalizes -0.0 to 0.0, so also group by the string form and keep an original value.
    by_value = unioned.join(hot_keys, is_hot, "left_semi").groupBy(
        "id", *aliased_columns(_values=values, _spelling=f"string({values})")
    )
    value_counts = by_value.agg(
        *aliased_columns(
            **{name: f"first({name})" for name in names}, _copies="count(*)"
        )
    )
    non_hot_rows = with_columns(
        unioned.join(hot_keys, is_hot, "left_anti"), _copies="1L"
    )
    return non_hot_rows.union(value_counts.select(non_hot_rows.columns))


def _collect_value_counts(value_counts: DataFrame) -> DataFrame:
    values = {
        name: f"if({name} IS NULL, NULL, {struct_of(value=name, copies='_copies')})"
        for name in value_counts.columns[1:-1]
    }
    return collect_inputs_by_id(value_counts.select("id", *aliased_columns(**values)))


def collect_inputs_by_id(unioned: DataFrame, tasks: int | None = None) -> DataFrame:
    # Repartition first: map-side aggregation with collect_list would not reduce shuffle size.
    list_aggs = aliased_columns(
        **{name: f"collect_list({name})" for name in unioned.columns[1:]}
    )
    return repartition_by_keys(unioned, ["id"], tasks).groupBy("id").agg(*list_aggs)


def merge_with_defaults(*inputs: DataFrame) -> DataFrame:
    """Return one row per id in any ``key_by_id`` input, with a single value from each input.

    An input that lacks the id defaults to an empty record and is listed in ``defaulted``. A
    duplicate id within an input fails the job. Values are counted rather than collected, so
    duplicates use no extra memory.
    """
    unioned = union_inputs(inputs)
    types = {field.name: field.dataType for field in unioned.schema[1:]}
    merged = unioned.groupBy("id").agg(
        *aliased_columns(**{name: f"first({name}, true)" for name in types}),
        *aliased_columns(**{f"_{name}_values": f"count({name})" for name in types}),
    )
    # Apply the check as a filter so that column pruning cannot remove it from the plan.
    uniqueness_check = " AND ".join(
        f"if(_{name}_values > 1, raise_error('{name} has several values for id ' || id), true)"
        for name in types
    )
    missing_inputs = ", ".join(
        f"if(_{name}_values = 0, '{name}', NULL)" for name in sorted(types)
    )
    return merged.filter(uniqueness_check).selectExpr(
        "id",
        *(
            f"coalesce({name}, {empty_value(data_type)}) AS {name}"
            for name, data_type in types.items()
        ),
        f"array_compact(array({missing_inputs})) AS defaulted",
    )


def empty_value(data_type: DataType) -> str:
    """Return SQL for a default value of ``data_type``, with null scalars and empty collections."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: empty_value(field.dataType) for field in data_type}
        )
    value = {ArrayType: "array()", MapType: "map()"}.get(type(data_type), "NULL")
    return f"CAST({value} AS {data_type.simpleString()})"
