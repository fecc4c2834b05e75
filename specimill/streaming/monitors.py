"""Aggregations for monitoring a running harvest, on either streaming or batch DataFrames.

Rows can arrive days late and must not be dropped, so there are no watermarks. State holds one
small row per result row, and partial aggregation prevents task skew from a hot dataset or id.
"""

from pyspark.sql import DataFrame

from specimill.facets.basic import interpret_basic
from specimill.facets.standard import location_facet, taxon_facet
from specimill.facets.temporal import interpret_temporal
from specimill.functions.sql import pushdown_barrier, with_columns, aliased_columns
from specimill.functions.text import is_filled
from specimill.lookups.countries import CountryLookup
from specimill.lookups.names import NameLookup
from specimill.operators.identity import id_states
from specimill.plans.occurrence_table import build_occurrence_table

_ROW_COUNT_AGGREGATES = {
    "input_rows": "count(*)",
    "blank_id_rows": f"count_if(NOT {is_filled('id')})",
}


def id_statuses(rows: DataFrame) -> DataFrame:
    """Mark each id as KEPT, or permanently as CONFLICT once its rows differ in content."""
    return id_states(rows).selectExpr(
        "id",
        "if(conflicting, 'CONFLICT', 'KEPT') AS status",
        "copies",
        "first_harvested_at",
        "last_harvested_at",
        "if(conflicting, NULL, scientific_name) AS scientific_name",
    )


def hourly_issue_rates(rows: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute the count and share of rows with term or date issues per dataset and clock hour."""
    interpreted_df = interpret_temporal(interpret_basic(rows, vocabularies))
    has_basic_issues = "size(basic.issues) > 0"
    has_temporal_issues = "size(temporal.issues) > 0"
    aggregates = {
        **_ROW_COUNT_AGGREGATES,
        "basic_issue_rows": f"count_if({has_basic_issues})",
        "temporal_issue_rows": f"count_if({has_temporal_issues})",
        "issue_share": f"count_if({has_basic_issues} OR {has_temporal_issues}) / count(*)",
    }
    by_hour = interpreted_df.groupBy(
        "dataset_key", *aliased_columns(hour="window(harvested_at, '1 hour')")
    )
    return by_hour.agg(*aliased_columns(**aggregates)).selectExpr(
        "dataset_key", "hour.start AS hour_start", *aggregates
    )


def harvest_slots(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Aggregate by dataset and ``gap_minutes`` tumbling window, which never spans two sessions."""
    aggregates = {
        "started_at": "min(harvested_at)",
        "ended_at": "max(harvested_at)",
        **_ROW_COUNT_AGGREGATES,
    }
    by_slot = rows.groupBy(
        "dataset_key",
        *aliased_columns(slot=f"window(harvested_at, '{gap_minutes} minutes')"),
    )
    return by_slot.agg(*aliased_columns(**aggregates)).selectExpr(
        "dataset_key", "slot.start AS slot", *aggregates
    )


def sessionize_harvests(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge stored ``harvest_slots`` into sessions with no gap longer than ``gap_minutes``.

    A late row only updates its slot, which may extend a session or merge two. Unlike a session
    window, this never shuffles all of a dataset's rows to a single task.
    """
    over_clause = "OVER (PARTITION BY dataset_key ORDER BY slot)"
    continues_session = (
        f"started_at <= lag(ended_at) {over_clause} + INTERVAL {gap_minutes} MINUTES"
    )
    sessionized_df = with_columns(
        with_columns(slots, goes_on=continues_session),
        run=f"sum(if(goes_on, 0, 1)) {over_clause}",
    )
    aggregates = aliased_columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        **{column: f"sum({column})" for column in _ROW_COUNT_AGGREGATES},
    )
    return sessionized_df.groupBy("dataset_key", "run").agg(*aggregates).drop("run")


def first_country_records(
    rows: DataFrame, countries: CountryLookup, taxonomy: NameLookup
) -> DataFrame:
    """Return the earliest report and the report count for each country and species."""
    facets = [location_facet(countries), taxon_facet(taxonomy)]
    occurrences_df = build_occurrence_table(
        rows.filter(is_filled("id")), facets, keep=["harvested_at"]
    )
    reports_df = with_columns(
        occurrences_df,
        found=pushdown_barrier("struct(mappable, country_code, species_key)"),
    )
    reports_df = reports_df.filter(
        "found.mappable AND found.country_code IS NOT NULL AND found.species_key IS NOT NULL"
    )
    first_report_expr = (
        "min(struct(harvested_at AS first_harvested_at, id, dataset_key))"
    )
    alerts_df = reports_df.groupBy("found.country_code", "found.species_key").agg(
        *aliased_columns(first=first_report_expr, reports="count(*)")
    )
    return alerts_df.select("country_code", "species_key", "first.*", "reports")
