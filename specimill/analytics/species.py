"""Spatial and temporal species analytics: country checklists, yearly trends and seasonality."""

from pyspark.sql import DataFrame

from specimill.analytics.maps import mapped_species
from specimill.functions.sql import with_columns, aliased_columns


def country_checklist(occurrences: DataFrame, backbone: DataFrame) -> DataFrame:
    """List species per country with first and last year, flagging those recorded nowhere else."""
    records = occurrences.filter("""country_code IS NOT NULL AND species_key IS NOT NULL
        AND NOT array_contains(issues, 'COUNTRY_MISMATCH')""")
    agg_exprs = {
        "records": "count(*)",
        "datasets": "count(DISTINCT dataset_key)",
        "first_year": "min(year)",
        "last_year": "max(year)",
        "first_id": "min(if(year IS NULL, NULL, struct(year, id))).id",
    }
    checklist = records.groupBy("country_code", "species_key").agg(
        *aliased_columns(**agg_exprs)
    )
    checklist = with_columns(
        checklist, only_here="count(*) OVER (PARTITION BY species_key) = 1"
    )
    species_names = backbone.selectExpr(
        "taxon_key AS species_key", "canonical_name AS species_name"
    )
    return checklist.join(species_names, "species_key", "left").select(
        "country_code", "species_key", "species_name", *agg_exprs, "only_here"
    )


def yearly_trends(
    occurrences: DataFrame, first_year: int, last_year: int, min_years: int = 5
) -> DataFrame:
    """Compute the least-squares slope of each species' yearly share of records.

    Using shares normalizes for sampling effort. Every year with any records is included. Years
    without the species contribute nothing to the sums below, so zero-filling is unnecessary.
    """
    records = occurrences.filter(
        f"species_key IS NOT NULL AND year BETWEEN {first_year} AND {last_year}"
    )
    yearly_totals = records.groupBy("year").agg(*aliased_columns(effort="count(*)"))
    period_stats = yearly_totals.selectExpr(
        "struct(count(*) AS years, avg(year) AS middle, var_pop(year) * count(*) AS spread)"
    )
    # Safe to broadcast: the totals have at most one row per year of the period.
    counts = (
        records.groupBy("species_key", "year")
        .count()
        .join(yearly_totals.hint("broadcast"), "year")
    )
    shares = with_columns(
        counts.withColumn("period", period_stats.scalar()), share="count / effort"
    )
    trends = shares.groupBy("species_key").agg(
        *aliased_columns(
            records="sum(count)",
            years_recorded="int(count(*))",
            mean_share="sum(share) / max(period.years)",
            peak_year="max_by(year, struct(share, -year))",
            slope="try_divide(sum(share * (year - period.middle)), max(period.spread))",
        )
    )
    return trends.filter(f"years_recorded >= {min_years}")


def seasonality(occurrences: DataFrame, min_records: int = 5) -> DataFrame:
    """Compute the 10th, 50th and 90th percentile day and peak month per species and hemisphere.

    The season starts on 1 January in the north and 1 July in the south, so summer is never split.
    """
    records = mapped_species(occurrences).filter(
        "record_day IS NOT NULL AND NOT array_contains(issues, 'DATE_UNLIKELY')"
    )
    southern_start = "make_date(year(record_day) - int(month(record_day) < 7), 7, 1)"
    season_columns = aliased_columns(
        hemisphere="if(latitude >= 0, 'N', 'S')",
        day=f"if(latitude >= 0, dayofyear(record_day), datediff(record_day, {southern_start}) + 1)",
        month="month(record_day)",
    )
    # Pre-aggregate so that each window partition has about one row per day of the year.
    partition_by = "PARTITION BY species_key, hemisphere"
    daily_counts = with_columns(
        records.groupBy("species_key", *season_columns).count(),
        so_far=f"sum(count) OVER ({partition_by} ORDER BY day)",
        total=f"sum(count) OVER ({partition_by})",
        in_month=f"sum(count) OVER ({partition_by} ORDER BY month RANGE CURRENT ROW)",
    )

    def percentile_day_expr(percentile: int) -> str:
        return f"min(day) FILTER (WHERE 100 * so_far >= {percentile} * total)"

    seasons = daily_counts.groupBy("species_key", "hemisphere").agg(
        *aliased_columns(
            records="sum(count)",
            onset_day=percentile_day_expr(10),
            median_day=percentile_day_expr(50),
            end_day=percentile_day_expr(90),
            peak_month="max_by(month, 12 * in_month - month)",
        )
    )
    return seasons.filter(f"records >= {min_records}")
