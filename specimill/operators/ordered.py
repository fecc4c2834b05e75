"""Skew-safe running sums, lag and lead within groups, without sorting a hot key in one task.

Without hot keys these are plain window functions. Otherwise the rows are range-partitioned into
slices, the window is evaluated per slice, and one summary row per slice carries state across slice
boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from specimill.functions.sql import (
    with_columns,
    midpoint,
    aliased_columns,
    with_output_columns,
)
from specimill.runtime.sizing import find_hot_keys
from specimill.runtime.workspace import materialize

_GROUP_WINDOW = "PARTITION BY _group"
_SLICE_WINDOW = f"{_GROUP_WINDOW} ORDER BY _slice"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``keys``. Set ``sliced`` if there may be hot keys."""

    keys: tuple[str, ...]
    sliced: bool

    @classmethod
    def measured_on(cls, rows: DataFrame, keys: Sequence[str]) -> "OrderedGroups":
        """Create an instance with slicing enabled if ``rows`` has hot keys.

        It suits any DataFrame whose groups are at most about as large as those of ``rows``.
        """
        return cls(tuple(keys), not find_hot_keys(rows, keys).isEmpty())

    def running_sums(
        self, rows: DataFrame, order_by: Sequence[str], **weights: str
    ) -> DataFrame:
        """For each weight, add its inclusive running sum ``<name>`` and group ``<name>_total``."""
        df, partition_clause = self._slices(rows, order_by)
        frame = f"{partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        running_window = f"OVER ({frame} CURRENT ROW)"
        total_window = f"OVER ({frame} UNBOUNDED FOLLOWING)"
        sums = {
            name: f"sum({weight}) {running_window}" for name, weight in weights.items()
        }
        sums |= {
            f"{name}_total": f"sum({weight}) {total_window}"
            for name, weight in weights.items()
        }
        if not self.sliced:
            return with_columns(df, **sums)

        offsets = {
            name: f"sum({name}) OVER ({_SLICE_WINDOW} {_PRECEDING_ROWS_FRAME})"
            for name in weights
        }
        offsets |= {
            f"{name}_total": f"sum({name}) OVER ({_GROUP_WINDOW}) - {name}"
            for name in weights
        }
        per_slice = {name: f"sum({weight})" for name, weight in weights.items()}
        df = _with_cross_slice_aggregates(df, per_slice, offsets)
        sums = {
            name: f"{sql} + coalesce(_other_{name}, 0)" for name, sql in sums.items()
        }
        return with_output_columns(rows, df, **sums)

    def with_previous(
        self, rows: DataFrame, order_by: Sequence[str], **values: str
    ) -> DataFrame:
        """Add each value from the previous row in the group (lag), or null on the first row."""
        return self._shifted(rows, order_by, values, "lag", "max_by")

    def with_next(
        self, rows: DataFrame, order_by: Sequence[str], **values: str
    ) -> DataFrame:
        """Add each value from the next row in the group (lead), or null on the last row."""
        return self._shifted(rows, order_by, values, "lead", "min_by")

    def medians(
        self, histogram: DataFrame, value_col: str, count_col: str
    ) -> DataFrame:
        """Compute each group's exact ``median`` and ``total`` count from a histogram."""
        cumulative = self.running_sums(histogram, [value_col], _reached=count_col)
        lower = f"min({value_col}) FILTER (WHERE 2 * _reached >= _reached_total)"
        upper = f"min({value_col}) FILTER (WHERE 2 * _reached > _reached_total)"
        aggregates = aliased_columns(
            median=midpoint(lower, upper), total=f"sum({count_col})"
        )
        return cumulative.groupBy(*self.keys).agg(*aggregates)

    def _shifted(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        values: dict[str, str],
        offset_fn: str,
        boundary_fn: str,
    ) -> DataFrame:
        """Apply lag or lead across slice boundaries. ``order_by`` must be unique within a group."""
        df, partition_clause = self._slices(rows, order_by)
        order_sql = ", ".join(order_by)
        values_struct = (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in values.items())
            + ")"
        )
        neighbour = f"{offset_fn}({values_struct}) OVER ({partition_clause} ORDER BY {order_sql})"
        if self.sliced:
            per_slice = {"edge": f"{boundary_fn}({values_struct}, struct({order_sql}))"}
            df = _with_cross_slice_aggregates(
                df, per_slice, {"edge": f"{offset_fn}(edge) OVER ({_SLICE_WINDOW})"}
            )
            neighbour = f"coalesce({neighbour}, _other_edge)"
        df = with_columns(df, _neighbour=neighbour)
        return with_output_columns(
            rows, df, **{name: f"_neighbour.{name}" for name in values}
        )

    def _slices(
        self, rows: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        """Return the window input, sliced if needed, and its PARTITION BY clause."""
        keys = ", ".join(self.keys)
        if not self.sliced:
            return rows, f"PARTITION BY {keys}"
        # Break ties in the sort order, such as duplicate rows, by input partition id.
        partitioned = with_columns(rows, _origin="spark_partition_id()")
        partitioned = partitioned.repartitionByRange(
            *self.keys, *order_by, "_origin"
        ).drop("_origin")
        sliced = with_columns(
            partitioned, _slice="spark_partition_id()", _group=f"struct({keys})"
        )
        return materialize(sliced, "slices"), f"{_GROUP_WINDOW}, _slice"


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with consecutive global row numbers, starting at 1."""
    global_group = OrderedGroups(("_all",), sliced=True)
    numbered = global_group.running_sums(
        with_columns(rows, _all="true"), order_by, **{name: "1"}
    )
    return numbered.drop("_all", f"{name}_total")


def _with_cross_slice_aggregates(
    sliced: DataFrame, per_slice: dict[str, str], across_slices: dict[str, str]
) -> DataFrame:
    """Add ``_other_<name>`` to the rows of the groups that span several slices.

    Only a slice's first and last groups can span slices, so the broadcast has at most two rows per
    slice.
    """
    summaries = sliced.groupBy("_group", "_slice").agg(*aliased_columns(**per_slice))
    window_cols = aliased_columns(
        **{f"_other_{name}": sql for name, sql in across_slices.items()}
    )
    lookup = summaries.select(
        "_group",
        "_slice",
        *window_cols,
        *aliased_columns(_n=f"count(*) OVER ({_GROUP_WINDOW})"),
    )
    return sliced.join(
        lookup.filter("_n > 1").hint("broadcast"), ["_group", "_slice"], "left"
    )
