"""Per-species summary statistics and outlier detection for measured traits."""

from pyspark.sql import DataFrame

from specimill.facets.measurements import list_measurements, measurement_rows
from specimill.functions.sql import pushdown_barrier, with_columns, aliased_columns
from specimill.functions.text import empty_if_null
from specimill.operators.ordered import OrderedGroups
from specimill.runtime.workspace import materialize

# Scales the median absolute deviation (MAD) so that scores are comparable to standard z-scores.
_NORMAL_QUARTILE = 0.6745


def extract_numeric_measurements(measurements: DataFrame) -> DataFrame:
    """Return ``id``, lowercased ``type``, ``unit`` and ``value_num`` for each numeric item."""
    items = with_columns(
        measurement_rows(measurements),
        item=pushdown_barrier("struct(item.type, item.unit, item.value_num)"),
    )
    return _select_numeric_items(items)


def trait_summary(occurrences: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute range, mean, exact median and standard deviation by species, sex, trait and unit."""
    group_keys = ["species_key", "sex", "type", "unit"]
    records = occurrences.filter("species_key IS NOT NULL").select(
        "id", "species_key", "sex"
    )
    items = with_columns(
        extract_numeric_measurements(measurements).join(records, "id"),
        sex=empty_if_null("sex"),
        unit=empty_if_null("unit"),
    )
    items = materialize(items, "items")
    summary = items.groupBy(*group_keys).agg(
        *aliased_columns(
            items="count(*)",
            records="count(DISTINCT id)",
            min_value="min(value_num)",
            max_value="max(value_num)",
            mean_value="avg(value_num)",
            stddev_value="stddev_samp(value_num)",
        )
    )
    histogram = items.groupBy(*group_keys, "value_num").count()
    medians = OrderedGroups.measured_on(items, group_keys).medians(
        histogram, "value_num", "count"
    )
    return summary.join(medians, group_keys).selectExpr(
        *summary.columns[:-1], "median AS median_value", "stddev_value"
    )


def measurement_outliers(
    occurrences: DataFrame,
    measurements: DataFrame,
    max_score: float = 3.5,
    min_items: int = 8,
) -> DataFrame:
    """Return items whose absolute modified z-score exceeds ``max_score``.

    Scores are computed per species, trait and unit from the median and the median absolute
    deviation, which are robust to outliers. Both are exact and use counts per distinct value.
    """
    group_keys = ["species_key", "type", "unit"]
    records = occurrences.filter("species_key IS NOT NULL").select("id", "species_key")
    items = _select_numeric_items(
        list_measurements(records, measurements), "item_no"
    ).filter("unit IS NOT NULL")
    items = materialize(items.join(records, "id"), "items")

    groups = OrderedGroups.measured_on(items, group_keys)
    histogram = items.groupBy(*group_keys, "value_num").count()
    medians = groups.medians(histogram, "value_num", "count").filter(
        f"total >= {min_items}"
    )
    medians = materialize(medians.drop("total"))
    deviations = with_columns(
        histogram.join(medians, group_keys), deviation="abs(value_num - median)"
    )
    mads = groups.medians(deviations, "deviation", "count").selectExpr(
        *group_keys, "median AS mad"
    )
    group_stats = materialize(medians.join(mads.filter("mad > 0"), group_keys))

    scored = with_columns(
        items.join(group_stats, group_keys),
        score=f"{_NORMAL_QUARTILE}D * (value_num - median) / mad",
    )
    return scored.filter(f"abs(score) > {max_score}D").select(
        "id", "item_no", *group_keys, "value_num", "median", "mad", "score"
    )


def _select_numeric_items(items: DataFrame, *extra_columns: str) -> DataFrame:
    return items.filter("item.value_num IS NOT NULL").selectExpr(
        "id", *extra_columns, "lower(item.type) AS type", "item.unit", "item.value_num"
    )
