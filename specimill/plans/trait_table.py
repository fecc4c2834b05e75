"""Pivot measurements to a wide table: one row per record, one column per trait, in common units."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.facets.measurements import measurement_rows
from specimill.functions.sql import (
    pushdown_barrier,
    with_columns,
    aliased_columns,
    quoted,
)
from specimill.operators.ordered import OrderedGroups
from specimill.runtime import files
from specimill.runtime.workspace import materialize, scratch
from specimill.sinks.table import KeyedTable

_RESERVED_COLUMNS = ("id", "dataset_key", "accepted_items", "rejected_items")


@dataclass(frozen=True)
class Trait:
    """A case-insensitive measurement type, with conversion factors to the unit of ``column``."""

    type: str
    column: str
    factors: Mapping[str, float]

    def __post_init__(self):
        if not self.factors or not all(map(math.isfinite, self.factors.values())):
            raise ValueError(f"trait '{self.type}' needs units with finite factors")


_TO_MILLIMETRES = {"mm": 1, "cm": 10, "m": 1000}

STANDARD_TRAITS = (
    Trait("length", "length_mm", _TO_MILLIMETRES),
    Trait("width", "width_mm", _TO_MILLIMETRES),
    Trait("mass", "mass_g", {"g": 1, "kg": 1000}),
    Trait("air temperature", "air_temperature_c", {"°C": 1}),
)


@dataclass(frozen=True)
class TraitTable:
    """A wide trait table and a quarantine table for rejected measurements, both under ``path``."""

    spark: SparkSession
    path: str
    traits: Sequence[Trait]

    def __post_init__(self):
        types = {trait.type.lower() for trait in self.traits}
        columns = {trait.column.lower() for trait in self.traits} - set(
            _RESERVED_COLUMNS
        )
        if not 0 < len(self.traits) == len(types) == len(columns):
            raise ValueError(
                "give at least one trait, each with a type and a column of its own"
            )

    @property
    def wide(self) -> KeyedTable:
        """The wide table, with one row per record that has at least one trait measurement.

        Its columns are ``id``, ``dataset_key``, the exact median of each trait's accepted amounts
        (null if there are none), and the ``accepted_items`` and ``rejected_items`` counts.
        """
        return KeyedTable(self.spark, files.join(self.path, "wide"), ["id"])

    @property
    def quarantine(self) -> KeyedTable:
        """Rejected items, keyed by ``id``, ``trait``, ``value`` and ``unit`` (empty if missing).

        Each row has a count in ``copies`` and the first ``reason`` that applies: NOT_A_NUMBER,
        UNKNOWN_UNIT, or OUT_OF_RANGE if the converted amount overflows a double.
        """
        key_columns = ["id", "trait", "value", "unit"]
        return KeyedTable(self.spark, files.join(self.path, "quarantine"), key_columns)

    def write(self, records: DataFrame, measurements: DataFrame) -> None:
        """Overwrite both tables using the measurements of the given records.

        Units must match exactly and rows are not deduplicated. Negative amounts and outliers are
        accepted.
        """
        with scratch(self.spark):
            # Materialize first so Spark can split a join skewed by a record's long logger series.
            record_keys = materialize(records.select("id", "dataset_key"), "records")
            items = materialize(
                self._items(measurements).join(record_keys, "id"), "items"
            )
            rejected = items.filter("reason IS NOT NULL").groupBy(
                *self.quarantine.key, "reason"
            )
            self.quarantine.replace(rejected.agg(*aliased_columns(copies="count(*)")))
            self.wide.replace(self._spread_out(items))

    def _items(self, measurements: DataFrame) -> DataFrame:
        """Return trait measurements with the converted ``amount`` and any rejection ``reason``."""
        map_entries = (
            f"lower({quoted(trait.type)}), {quoted(trait.column)}"
            for trait in self.traits
        )
        factor_cases = (
            f"WHEN trait = {quoted(trait.column)} AND item.unit = {quoted(unit)} THEN {factor}D"
            for trait in self.traits
            for unit, factor in trait.factors.items()
        )
        item_expr = "struct(item.type, item.value, item.unit, item.value_num)"
        df = with_columns(
            measurement_rows(measurements), item=pushdown_barrier(item_expr)
        )
        df = with_columns(df, trait=f"map({', '.join(map_entries)})[lower(item.type)]")
        df = with_columns(
            df, amount=f"item.value_num * CASE {' '.join(factor_cases)} END"
        )
        reason_expr = """CASE WHEN item.value_num IS NULL THEN 'NOT_A_NUMBER'
            WHEN amount IS NULL THEN 'UNKNOWN_UNIT'
            WHEN abs(amount) = double('inf') THEN 'OUT_OF_RANGE' END"""
        derived_columns = aliased_columns(
            unit="coalesce(item.unit, '')", reason=reason_expr
        )
        trait_items = df.filter("trait IS NOT NULL")
        return trait_items.select(
            "id", "trait", "item.value", "amount", *derived_columns
        )

    def _spread_out(self, items: DataFrame) -> DataFrame:
        """Pivot items to one row per record, with the median of each trait.

        Medians are computed from counts per amount to avoid collecting a record's items in one task.
        """
        group_keys = ["id", "dataset_key", "trait"]
        amount_counts = (
            items.filter("reason IS NULL").groupBy(*group_keys, "amount").count()
        )
        medians = OrderedGroups.measured_on(items, group_keys).medians(
            amount_counts, "amount", "count"
        )
        rejected = items.filter("reason IS NOT NULL").select(*group_keys, "reason")
        format_pivot_expr = "max(median) FILTER (WHERE trait = {})".format
        aggregations = aliased_columns(
            **{
                trait.column: format_pivot_expr(quoted(trait.column))
                for trait in self.traits
            },
            accepted_items="coalesce(sum(total), 0)",
            rejected_items="count(reason)",
        )
        combined = medians.unionByName(rejected, allowMissingColumns=True)
        return combined.groupBy("id", "dataset_key").agg(*aggregations)
