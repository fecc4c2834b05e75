"""Queries that deduplicate records and group related rows by id."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics.identifiers import id_conflicts, orphan_rows, orphan_summary
from specimill.facets.base import apply_facets
from specimill.functions.issues import format_issue_codes, merge_issue_codes
from specimill.functions.sql import pushdown_barrier, aliased_columns
from specimill.functions.text import empty_if_null
from specimill.operators import cogroup, identity, revisions, verbatim
from specimill.operators.cogroup import key_by_id
from specimill.queries.inputs import QueryInputs
from specimill.runtime.workspace import materialize
from specimill.terms import (
    CONTENT_COLUMNS,
    EXTENSION_COLUMNS,
    MEASUREMENT,
    MULTIMEDIA,
    term_of,
)


def unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by id, dropping ids with conflicting rows."""
    columns = ("dataset_key", "scientific_name", "event_date", "locality")
    return (
        QueryInputs(spark, data_dir)
        .records()
        .select("id", *columns, "copies", "first_harvested_at")
    )


def unique_ids_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records retained by the strict ``drop_all`` and lenient ``keep_one`` policies."""
    occurrences = QueryInputs(spark, data_dir).table("occurrences")
    records = identity.unique_ids(occurrences, "keep_one", stored=True)
    # The drop_all result is the subset of keep_one records that had exactly one source row.
    policy_expr = "explode(if(copies = 1, array('drop_all', 'keep_one'), array('keep_one'))) AS policy"
    return records.selectExpr(
        policy_expr,
        "id",
        "copies",
        "variants",
        "dataset_key",
        "scientific_name",
        "event_date",
    )


def id_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with conflicting values for each dropped id."""
    return id_conflicts(QueryInputs(spark, data_dir).table("occurrences"))


def nest_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core row with its media and measurement rows formatted as text."""
    inputs = QueryInputs(spark, data_dir)
    core = inputs.table("occurrences").select("id", "dataset_key")

    def count_expr(row_type: str) -> str:
        return f"coalesce(array_size(extensions.{row_type}), 0)"

    def text_expr(row_type: str) -> str:
        fields = ", ".join(
            empty_if_null(f"r.{term_of(column)}")
            for column in EXTENSION_COLUMNS[row_type]
        )
        return rf"array_join(transform(extensions.{row_type}, r -> concat_ws('|', {fields})), '\n')"

    return verbatim.nest_extensions(
        core, inputs.extensions(), ids_repeat=True
    ).selectExpr(
        *core.columns,
        f"{count_expr(MULTIMEDIA)} AS media_rows",
        f"{count_expr(MEASUREMENT)} AS measurement_rows",
        f"{text_expr(MULTIMEDIA)} AS media",
        f"{text_expr(MEASUREMENT)} AS measurements",
    )


def orphan_extension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extension rows with no matching document and count them by id and reason."""
    inputs = QueryInputs(spark, data_dir)
    orphans = orphan_rows(inputs.table("occurrences"), inputs.extensions())
    return orphan_summary(materialize(orphans, "quarantine"))


def keyed_verbatim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records in the key-value format used to store and merge inputs."""
    keyed = key_by_id(
        QueryInputs(spark, data_dir).records(), "verbatim", CONTENT_COLUMNS
    )
    return keyed.selectExpr("id", "to_json(verbatim) AS verbatim")


def cogroup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup four inputs by id and summarize the rows for every id present in any of them."""
    inputs = QueryInputs(spark, data_dir)
    grouped = cogroup.cogroup_by_id(
        key_by_id(inputs.table("occurrences"), "core", ["scientific_name"]),
        key_by_id(
            inputs.table("multimedia"), "media", ["media_identifier"], key="coreid"
        ),
        key_by_id(
            inputs.table("measurements"),
            "measurement",
            ["measurement_value"],
            key="coreid",
        ),
        key_by_id(inputs.table("occurrence_revisions"), "revision", ["revision_key"]),
    )

    def concat_sorted(name: str, field: str) -> str:
        return f"array_join(CAST(sort_array({name}.{field}) AS ARRAY<STRING>), '|')"

    return grouped.select(
        "id",
        *aliased_columns(
            **{f"{name}_rows": f"bigint(size({name}))" for name in grouped.columns[1:]},
            names=concat_sorted("core", "scientific_name"),
            identifiers=concat_sorted("media", "media_identifier"),
            measured=concat_sorted("measurement", "measurement_value"),
            revision_keys=concat_sorted("revision", "revision_key"),
        ),
    )


def merge_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize four inputs separately, then merge by id with defaults for missing inputs."""
    inputs = QueryInputs(spark, data_dir)
    records = materialize(
        key_by_id(inputs.records(), "verbatim", CONTENT_COLUMNS), "verbatim"
    )

    def build_non_null_facet(name: str, required_field: str) -> DataFrame:
        interpreted = apply_facets(
            records.select("id", "verbatim.*"), inputs.facets([name])
        )
        facet = interpreted.selectExpr("id", f"{pushdown_barrier(name)} AS {name}")
        return key_by_id(facet.filter(f"{name}.{required_field} IS NOT NULL"), name)

    basic = build_non_null_facet("basic", "basis_of_record")
    temporal = build_non_null_facet("temporal", "date_start")
    media = key_by_id(
        inputs.table("multimedia"), "media", EXTENSION_COLUMNS[MULTIMEDIA], key="coreid"
    )
    merged = cogroup.merge_with_defaults(
        records,
        materialize(basic, "basic"),
        materialize(temporal, "temporal"),
        materialize(cogroup.cogroup_by_id(media), "media"),
    )
    return merged.selectExpr(
        "id",
        "array_join(defaulted, ',') AS defaulted",
        "verbatim.dataset_key",
        "basic.basis_of_record",
        "basic.sex",
        "temporal.date_start",
        "size(media) AS media_rows",
        format_issue_codes(merge_issue_codes(["basic", "temporal"])),
    )


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full record history and list each version with its validity interval."""
    inputs = QueryInputs(spark, data_dir)
    history = revisions.build_record_history(
        inputs.records(), inputs.table("occurrence_revisions")
    )
    return materialize(history, "history").select(
        "id", "version", "revision_key", "valid_from", "valid_to", "scientific_name"
    )
