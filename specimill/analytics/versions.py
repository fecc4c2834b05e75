"""Change detection between full snapshots of a dataset."""

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, differing_keys, aliased_columns
from specimill.operators.identity import unique_ids
from specimill.operators.ordered import OrderedGroups
from specimill.runtime.workspace import materialize
from specimill.sources.archives import Archives
from specimill.sources.packaging import OK


def version_changes(archives: Archives) -> DataFrame:
    """Return the ids ADDED, REMOVED or CHANGED in each valid archive since the previous one.

    Only verbatim core terms are compared, so packaging, dialect and ordering are ignored.
    """
    valid_archives = archives.statuses().filter(f"status = '{OK}'")
    version_pairs = OrderedGroups.measured_on(
        valid_archives, ["dataset_key"]
    ).with_previous(
        valid_archives,
        ["delivered_at", "archive_key"],
        previous_archive_key="archive_key",
    )
    # Each archive is read once, but may be the newer side of one diff and the older of the next.
    diff_sides = materialize(
        version_pairs.filter("previous_archive_key IS NOT NULL").selectExpr(
            "struct(archive_key, dataset_key, previous_archive_key) AS step",
            "stack(2, archive_key, true, previous_archive_key, false) AS (archive_key, is_newer)",
        )
    )
    records = unique_ids(
        archives.only(diff_sides).core_rows(), content=["terms"], scope=["archive_key"]
    )
    agg_columns = aliased_columns(
        newer="first(if(is_newer, terms, NULL), true)",
        older="first(if(is_newer, NULL, terms), true)",
    )
    compared = (
        records.join(diff_sides, "archive_key").groupBy("step", "id").agg(*agg_columns)
    )
    compared = with_columns(compared, changed=differing_keys("newer", "older"))
    change_type = "if(older IS NULL, 'ADDED', if(newer IS NULL, 'REMOVED', 'CHANGED'))"
    return compared.filter(
        "older IS NULL OR newer IS NULL OR size(changed) > 0"
    ).selectExpr(
        "step.archive_key",
        "id",
        "step.dataset_key",
        "step.previous_archive_key",
        f"{change_type} AS change",
        "array_join(changed, ',') AS changed_terms",
    )
