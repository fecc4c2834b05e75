"""Flattened output for list-valued facets, with one row per item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from specimill.functions.issues import issue_codes
from specimill.operators.ordered import OrderedGroups


def build_item_listing(
    records: DataFrame,
    item_rows: DataFrame,
    record_groups: OrderedGroups,
    order_by: Sequence[str],
    codes: Sequence[str],
) -> DataFrame:
    """Build ``(id, item_no, item, issues)`` from the records' ``item_rows(id, item, issue, ...)``.

    Items are numbered from 1 in ``order_by`` order, and ``issues`` covers the whole record. A
    record without items gets one null item, numbered 0. Each record is unioned into its group as a
    marker row, which avoids both a join and collecting a record's items in memory.
    """
    marker_rows = records.selectExpr("id", "true AS is_head")
    running_counts = record_groups.running_sums(
        item_rows.unionByName(marker_rows, allowMissingColumns=True),
        order_by,
        heads="int(is_head IS NOT NULL)",
        items="int(item IS NOT NULL)",
        **{code: f"int(issue <=> '{code}')" for code in codes},
    )
    issues = issue_codes(**{code: f"{code}_total > 0" for code in codes})
    output_rows = running_counts.filter(
        "heads_total > 0 AND (item IS NOT NULL OR (is_head AND items_total = 0))"
    )
    return output_rows.selectExpr(
        "id", "int(items) AS item_no", "item", f"{issues} AS issues"
    )
