"""Approximate aggregations using mergeable sketches, for queries too expensive to run exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.functions.text import empty_if_null, trimmed
from specimill.runtime.workspace import materialize

# 2^14 registers give a standard error below one percent.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch with m counters has a maximum error of this factor * row count / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Two datasets with similarity 0.5 share no LSH bucket with probability 0.0003. The 512 hashes
# estimate similarity with a standard error of at most 0.023.
_BANDS, _HASHES_PER_BAND = 128, 4
_SIMILARITY_MARGIN = 0.1


def species_sketches(occurrences: DataFrame) -> DataFrame:
    """Compute the record count and a HyperLogLog ``sketch`` of species per country and year.

    The result can be stored and appended to incrementally; ``species_estimates`` merges the rows.
    """
    records = occurrences.dropna(subset=["country_code", "year", "species_key"])
    return records.groupBy("country_code", "year").agg(
        *aliased_columns(
            records="count(*)",
            sketch=f"hll_sketch_agg(species_key, {_HLL_LOG_REGISTERS})",
        )
    )


def species_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct species by country and year, by each, and overall."""
    totals = sketches.cube("country_code", "year").agg(
        *aliased_columns(
            level="array('COUNTRY_YEAR', 'COUNTRY', 'YEAR', 'ALL')[grouping_id()]",
            records="sum(records)",
            species_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return totals.select("level", "country_code", "year", "records", "species_estimate")


def measurement_quantiles(
    measurements: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of ``extract_numeric_measurements`` output by type and unit.

    The relative rank error is at most 1 / ``accuracy``.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary = measurements.groupBy(
        "type", *aliased_columns(unit=empty_if_null("unit"))
    ).agg(
        *aliased_columns(
            items="count(*)",
            min_value="min(value_num)",
            max_value="max(value_num)",
            found=f"approx_percentile(value_num, array({fractions}), {accuracy})",
        )
    )
    columns = {
        f"p{percentile:02}": f"found[{i}]" for i, percentile in enumerate(percentiles)
    }
    return with_columns(summary, **columns).drop("found")


def frequent_values(
    df: DataFrame,
    column: str,
    guaranteed_share: float = 0.002,
    min_share: float = 0.001,
) -> DataFrame:
    """Find a column's most frequent trimmed values in one pass that shuffles only sketches.

    Values in at least ``guaranteed_share`` of the non-blank rows are always reported; values below
    ``min_share`` never are.
    """
    threshold = (guaranteed_share + min_share) / 2
    margin = (guaranteed_share - min_share) / 2
    top_k = math.ceil(1 / min_share)
    num_counters = max(top_k, math.ceil(2 * _FREQUENT_ITEMS_ERROR / margin))
    values = df.selectExpr(f"{trimmed(column)} AS value").filter("value IS NOT NULL")
    sketch = values.selectExpr(
        f"approx_top_k(value, {top_k}, {num_counters}) AS top", "count(*) AS total_rows"
    )
    top_values = sketch.selectExpr(
        f"inline(top) AS ({column}, estimated_rows)", "total_rows"
    )
    return top_values.filter(f"estimated_rows >= {threshold}D * total_rows")


def dataset_overlap(occurrences: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find dataset pairs whose sets of (species, day) observations have high Jaccard similarity.

    MinHash LSH generates the candidates, avoiding an all-pairs join on observations shared by
    thousands of datasets. Each pair is emitted only for its first matching band and scored from its
    signatures, without rescanning the observations. To minimize false negatives, pairs slightly
    below ``min_similarity`` are also returned.
    """
    observations = (
        occurrences.select("dataset_key", "species_key", "record_day")
        .dropna()
        .distinct()
    )
    observations = materialize(
        with_columns(observations, find="xxhash64(species_key, record_day)"), "finds"
    )
    minhash_exprs = [
        f"min(xxhash64(band * {_HASHES_PER_BAND} + {n}, find))"
        for n in range(_HASHES_PER_BAND)
    ]
    banded = with_columns(observations, band=f"explode(sequence(1, {_BANDS}))").groupBy(
        "dataset_key", "band"
    )
    banded = banded.agg(
        *aliased_columns(finds="count(*)", hashes=f"array({', '.join(minhash_exprs)})")
    )
    signatures = banded.groupBy("dataset_key", "finds").agg(
        *aliased_columns(bands="sort_array(collect_list(struct(band, hashes))).hashes")
    )
    signatures = materialize(signatures, "signatures")

    buckets = with_columns(
        signatures, buckets="transform(bands, band -> xxhash64(band))"
    )
    buckets = buckets.selectExpr(
        "dataset_key", "buckets", "posexplode(buckets) AS (band, bucket)"
    )
    buckets = buckets.selectExpr(
        "dataset_key", "slice(buckets, 1, band) AS earlier", "bucket"
    )
    candidates = (
        buckets.toDF("dataset_a", "earlier_a", "bucket")
        .join(buckets.toDF("dataset_b", "earlier_b", "bucket"), "bucket")
        .filter("dataset_a < dataset_b AND NOT arrays_overlap(earlier_a, earlier_b)")
        .select("dataset_a", "dataset_b")
    )
    for side in "ab":
        signature = signatures.toDF(f"dataset_{side}", f"finds_{side}", f"bands_{side}")
        candidates = candidates.join(signature, f"dataset_{side}")
    match_count = "size(array_intersect(flatten(bands_a), flatten(bands_b)))"
    estimate = aliased_columns(
        similarity_estimate=f"{match_count} / {_BANDS * _HASHES_PER_BAND}"
    )
    scored_pairs = candidates.select(
        "dataset_a", "dataset_b", "finds_a", "finds_b", *estimate
    )
    return scored_pairs.filter(
        f"similarity_estimate >= {min_similarity - _SIMILARITY_MARGIN}D"
    )
