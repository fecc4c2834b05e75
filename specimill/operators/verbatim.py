"""Build verbatim records: all of a publisher's raw data for one occurrence in a single row.

A verbatim record has an ``id``, ``terms`` with its core terms by name, and ``extensions`` with its
extension rows by row type. The last two are structs for tables, whose schema is known, and maps for
archives, whose schema is not. Spark reads both as ``value['name']`` and serializes both to the same
JSON.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.functions.text import is_filled, null_if_empty
from specimill.operators.cogroup import collect_inputs_by_id, key_by_id, union_inputs
from specimill.operators.identity import unique_ids
from specimill.operators.packing import pack_column, unpacked
from specimill.runtime.sizing import (
    repartition_by_keys,
    estimate_grouping_tasks,
    likely_hot_groups,
    is_small_input,
)
from specimill.runtime.workspace import materialize
from specimill.sources.archives import Archives
from specimill.terms import CONTENT_COLUMNS, EXTENSION_COLUMNS, term_of

# Approximate text size of a harvested core or extension row.
_ROW_BYTES = 150


def term_struct(columns: Sequence[str]) -> str:
    """Return SQL for a struct of the columns as strings, named by term, with null for empty values."""
    return struct_of(
        **{term_of(column): null_if_empty(f"string({column})") for column in columns}
    )


def with_terms(df: DataFrame) -> DataFrame:
    """Nest the content columns of flat core rows into a ``terms`` struct."""
    return with_columns(df, terms=term_struct(CONTENT_COLUMNS)).drop(*CONTENT_COLUMNS)


def build_records_from_tables(
    core_rows: DataFrame,
    extensions: Mapping[str, DataFrame],
    policy: str = "drop_conflicting",
) -> DataFrame:
    """Build verbatim records from a core table and its extension tables, keyed by row type."""
    tables = [core_rows, *extensions.values()]
    tasks = None
    if policy != "keep_one" and not (core_rows.isStreaming or is_small_input(tables)):
        text_bytes = _ROW_BYTES * sum(table.count() for table in tables)
        tasks = estimate_grouping_tasks(core_rows.sparkSession, text_bytes)
    records = _deduplicate_records(with_terms(core_rows), policy, tasks=tasks)
    return nest_extensions(records, extensions, tasks=tasks)


def nest_extensions(
    core: DataFrame,
    extensions: Mapping[str, DataFrame],
    ids_repeat: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``extensions``: per row type, the rows whose ``coreid`` matches the core id, or null.

    Rows are sorted by value, so input order does not matter. Every core row is kept, and orphan
    extension rows are dropped. Set ``ids_repeat`` if the core has not been deduplicated. If the
    core is partitioned by id, pass its partition count as ``tasks`` to co-partition the extensions.
    """
    arrays = {
        row_type: f"CAST(NULL AS {_array_type(row_type)})"
        for row_type in EXTENSION_COLUMNS
    }
    if extensions:
        extension_rows = union_inputs(
            [
                _key_extension_rows(row_type, table)
                for row_type, table in extensions.items()
            ]
        )
        nested = collect_inputs_by_id(
            _drop_hot_key_orphans(extension_rows, core, ["id"]), tasks
        )
        core = core.join(materialize(nested) if ids_repeat else nested, "id", "left")
        arrays |= {
            row_type: f"if(size({row_type}) > 0, sort_array({row_type}), NULL)"
            for row_type in extensions
        }
    return with_columns(core, extensions=struct_of(**arrays)).drop(*extensions)


def build_records_from_archives(
    archives: Archives, policy: str = "drop_conflicting"
) -> DataFrame:
    """Build verbatim records from archives, including ``archive_key``. Ids are scoped per archive."""
    keys = ["archive_key", "id"]
    core_rows = archives.core_rows()
    tasks = None
    if policy != "keep_one":
        tasks = estimate_grouping_tasks(core_rows.sparkSession, archives.text_bytes)
    records = _deduplicate_records(core_rows, policy, ["archive_key"], tasks)
    extension_rows = archives.extension_rows().filter(is_filled("id"))
    if archives.has_large_extensions:
        extension_rows = _drop_hot_key_orphans(extension_rows, records, keys)
    records = records.join(_nest_term_maps(extension_rows, keys, tasks), keys, "left")
    return with_columns(records, extensions="coalesce(extensions, map())")


def _deduplicate_records(
    df: DataFrame, policy: str, scope: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Deduplicate records by id according to ``policy``, packing ``terms`` for the shuffle."""
    # This policy breaks ties by a hash of the terms, so packing would change which record is kept.
    if policy == "keep_one":
        return unique_ids(df, policy, ["terms"], scope)
    records = unique_ids(
        pack_column(df, "terms"), policy, ["terms"], scope, tasks=tasks
    )
    return unpacked(records, "terms")


def _key_extension_rows(row_type: str, table: DataFrame) -> DataFrame:
    data_columns = [
        column for column in table.columns if column not in ("coreid", "harvested_at")
    ]
    nested = with_columns(
        table, **{row_type: term_struct(EXTENSION_COLUMNS.get(row_type, data_columns))}
    )
    return key_by_id(nested, row_type, key="coreid")


def _array_type(row_type: str) -> str:
    fields = ", ".join(
        f"{term_of(column)}: STRING" for column in EXTENSION_COLUMNS[row_type]
    )
    return f"ARRAY<STRUCT<{fields}>>"


def _nest_term_maps(
    extension_rows: DataFrame, keys: list[str], tasks: int | None
) -> DataFrame:
    """Collect each record's extension rows into a map keyed by row type.

    Rows are sorted by their interpreted terms, then by all terms, regardless of file column order.
    """

    def sort_keys_sql(row_type: str) -> str:
        return ", ".join(
            f"terms['{term_of(column)}']" for column in EXTENSION_COLUMNS[row_type]
        )

    cases = " ".join(
        f"WHEN '{row_type}' THEN array({sort_keys_sql(row_type)})"
        for row_type in EXTENSION_COLUMNS
    )
    row_struct = struct_of(
        kind="row_type", cells=f"CASE row_type {cases} END", all="map_entries(terms)"
    )
    by_record = unpacked(
        repartition_by_keys(pack_column(extension_rows, "terms"), keys, tasks), "terms"
    ).groupBy(*keys)
    nested = by_record.agg(
        *aliased_columns(_rows=f"sort_array(collect_list({row_struct}))")
    )
    rows_of_type = (
        "transform(filter(_rows, r -> r.kind = kind), r -> map_from_entries(r.all))"
    )
    entries = (
        f"transform(array_distinct(_rows.kind), kind -> struct(kind, {rows_of_type}))"
    )
    return nested.selectExpr(*keys, f"map_from_entries({entries}) AS extensions")


def _drop_hot_key_orphans(
    extension_rows: DataFrame, core: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop extension rows for hot keys that match no core record, such as a placeholder id.

    This limits what one task collects to roughly the size of one document. Finding hot keys scans
    only the key columns. The core is read only if there are hot keys, and then only the rows with
    those keys are deduplicated.
    """
    hot_keys = materialize(likely_hot_groups(extension_rows, keys), "hot-ids")
    if hot_keys.isEmpty():
        return extension_rows
    # Spark cannot split skewed partitions on the right of an anti-join, so deduplicate the keys.
    matched_keys = core.select(*keys).distinct().join(hot_keys, keys, "left_semi")
    return extension_rows.join(
        materialize(hot_keys.join(matched_keys, keys, "left_anti")), keys, "left_anti"
    )
