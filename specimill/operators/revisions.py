"""Resolve record updates and withdrawals, which may arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns
from specimill.functions.text import is_filled
from specimill.operators.identity import (
    fingerprint,
    latest_per_key,
    nullify_empty_cells,
)
from specimill.operators.ordered import OrderedGroups
from specimill.terms import CONTENT_COLUMNS

REVISION_ORDER = ("revised_at", "revision_key")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each non-blank id."""
    return latest_per_key(revisions.filter(is_filled("id")), ["id"], REVISION_ORDER)


def get_current_records(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each id's latest revision, falling back to its harvested record.

    Withdrawn ids are included, with ``withdrawn`` set. ``revision_key`` is null if never revised.
    """
    latest_revisions = get_latest_revisions(revisions).drop("revised_at")
    unrevised = records.join(latest_revisions, "id", "left_anti")
    unrevised = unrevised.selectExpr("id", "false AS withdrawn", *CONTENT_COLUMNS)
    return latest_revisions.unionByName(unrevised, allowMissingColumns=True)


def build_record_history(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version's terms, ``valid_from`` and ``valid_to``.

    The harvested record is the first version. No-op and duplicate revisions create no version, and
    a withdrawal only closes the current one.
    """
    revisions = revisions.filter(is_filled("id"))
    by_id = OrderedGroups.measured_on(revisions, ["id"])
    harvested = records.selectExpr(
        "id",
        "false AS is_revision",
        "first_harvested_at AS valid_from",
        "bigint(NULL) AS revision_key",
        "false AS withdrawn",
        *CONTENT_COLUMNS,
    )
    revised = nullify_empty_cells(
        revisions.dropDuplicates(["revision_key"])
    ).selectExpr(
        "id", "true", "revised_at", "revision_key", "withdrawn", *CONTENT_COLUMNS
    )
    states = harvested.union(revised)
    states = with_columns(states, content=f"if(withdrawn, NULL, {fingerprint(states)})")

    order_by = ["is_revision", "valid_from", "revision_key"]
    changes = by_id.with_previous(states, order_by, earlier="content").filter(
        "NOT content <=> earlier"
    )
    changes = by_id.with_next(changes, order_by, valid_to="valid_from").filter(
        "NOT withdrawn"
    )
    return by_id.running_sums(changes, order_by, version="1").selectExpr(
        "id",
        "int(version) AS version",
        "revision_key",
        "valid_from",
        "valid_to",
        *CONTENT_COLUMNS,
    )
