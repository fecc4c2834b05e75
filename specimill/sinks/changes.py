"""Change data capture between two versions of a keyed table, for syncing downstream copies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.sinks.table import KeyedTable

# Nulls are omitted, so a column missing from one version equals a null in the other.
_JSON_OPTIONS = """map('ignoreNullFields', 'true', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""

_CHANGE_TYPE_SQL = """CASE WHEN old_digest IS NULL THEN 'INSERTED'
    WHEN new_digest IS NULL THEN 'DELETED' ELSE 'UPDATED' END"""


def compute_net_changes(
    table: KeyedTable,
    since: int,
    until: int,
    compare_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each changed ``key`` with its ``change`` type and new ``row`` (null if deleted).

    The change type is INSERTED, UPDATED or DELETED. If ``since`` is 0, every row is an insert. Rows
    that were rewritten unchanged, or changed and then reverted, are omitted. If ``compare_columns``
    is given, rows that differ only in other columns are omitted too.

    Reads only the deltas between the versions and the affected buckets of the earlier version. Only
    keys and digests from those buckets are shuffled. Falls back to a full comparison if the table
    was replaced in between or a delta's folder has been deleted.
    """
    if not 0 <= since <= until:
        raise ValueError(
            f"there are no changes from version {since} to version {until}"
        )

    def build_digest_sql(df: DataFrame) -> str:
        columns = [
            c
            for c in df.columns
            if compare_columns is None or c in (*table.key, *compare_columns)
        ]
        return f"unhex(sha2(to_json({_struct_sql(sorted(columns))}, {_JSON_OPTIONS}), 256))"

    def select_key_and_digest(df: DataFrame) -> DataFrame:
        return df.select(*table.key, *aliased_columns(_digest=build_digest_sql(df)))

    key_sql = _struct_sql(table.key)
    if since == 0:
        return table.read(until).select(
            *aliased_columns(key=key_sql, change="'INSERTED'", row="struct(*)")
        )
    if delta := table.written_between(since, until):
        changed_keys, new_df = delta
        old_df = table.lookup(changed_keys, since, select_key_and_digest)
    else:
        old_df = select_key_and_digest(table.read(since))
        new_df = table.read(until)
    old_df = old_df.select(*aliased_columns(key=key_sql, old_digest="_digest"))
    new_df = new_df.select(
        *aliased_columns(
            key=key_sql, new_digest=build_digest_sql(new_df), row="struct(*)"
        )
    )
    changed_df = old_df.join(new_df, "key", "full").filter(
        "NOT old_digest <=> new_digest"
    )
    return with_columns(changed_df, change=_CHANGE_TYPE_SQL).select(
        "key", "change", "row"
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{column}`' for column in columns)})"
