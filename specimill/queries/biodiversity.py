"""Maps and species statistics from the typed occurrence table."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics import fieldwork, maps, ranges, species, traits
from specimill.plans.trait_table import STANDARD_TRAITS, TraitTable
from specimill.queries.inputs import MAP_COLUMNS, QueryInputs


def country_species_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the species recorded in each country."""
    inputs = QueryInputs(spark, data_dir)
    occurrences = inputs.occurrences(
        "id", "dataset_key", "country_code", "species_key", "year", "issues"
    )
    return species.country_checklist(occurrences, inputs.table("backbone"))


def density_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write record and species counts per map cell for zoom levels 0 to 10, and read them back."""
    inputs = QueryInputs(spark, data_dir)
    return maps.write_tiles(
        maps.density_tiles(inputs.occurrences("year", *MAP_COLUMNS)),
        inputs.new_path("tiles"),
    )


def grid_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute richness, diversity and endemism per one-degree cell."""
    return maps.grid_diversity(QueryInputs(spark, data_dir).occurrences(*MAP_COLUMNS))


def spatial_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best record of each species in each quarter-degree cell."""
    return maps.thin_records(
        QueryInputs(spark, data_dir).occurrences(
            "id", "uncertainty_m", "year", *MAP_COLUMNS
        )
    )


def species_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' occupied cells and range area."""
    return ranges.range_sizes(QueryInputs(spark, data_dir).occurrences(*MAP_COLUMNS))


def species_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' populations as connected components of adjacent half-degree cells."""
    return ranges.populations(
        QueryInputs(spark, data_dir).occurrences("year", *MAP_COLUMNS)
    )


def species_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each species' share of records from 1980 to 2024."""
    return species.yearly_trends(
        QueryInputs(spark, data_dir).occurrences("species_key", "year"), 1980, 2024
    )


def species_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time of year each species is observed in each hemisphere."""
    return species.seasonality(
        QueryInputs(spark, data_dir).occurrences("record_day", "issues", *MAP_COLUMNS)
    )


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of species that are repeatedly recorded on the same visit."""
    inputs = QueryInputs(spark, data_dir)
    return fieldwork.species_cooccurrence(
        inputs.occurrences("dataset_key", "record_day", *MAP_COLUMNS)
    )


def species_trait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric measurements by species, sex, trait and unit."""
    inputs = QueryInputs(spark, data_dir)
    return traits.trait_summary(
        inputs.occurrences("id", "species_key", "sex"), inputs.table("measurements")
    )


def record_trait_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each record's length, width, mass and air temperature in common units."""
    inputs = QueryInputs(spark, data_dir)
    table = TraitTable(spark, inputs.new_path("traits"), STANDARD_TRAITS)
    table.write(inputs.records(), inputs.table("measurements"))
    return table.wide.read()


def collector_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collector's trips, with the maximum distance covered in a day."""
    columns = (
        "id",
        "recorded_by",
        "record_day",
        "mappable",
        "latitude",
        "longitude",
        "country_code",
    )
    return fieldwork.collector_trips(QueryInputs(spark, data_dir).occurrences(*columns))
