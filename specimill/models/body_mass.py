"""Estimate body mass from length and taxonomy.

Mass is modelled as a power law of length, with a coefficient shared by related taxa. The exponent
is fitted by trimmed least squares. The coefficient is a per-taxon median, shrunk towards the parent
taxon's estimate when records are sparse, making the model robust to unit errors and unseen taxa.
"""

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.operators.ordered import OrderedGroups
from specimill.runtime.workspace import materialize

# Fields of the taxon facet, from the highest rank to the lowest.
LINEAGE_COLUMNS = (
    "kingdom",
    "class_name",
    "order_name",
    "family",
    "genus",
    "accepted_key",
)

_ISOMETRIC_EXPONENT = 3.0
_INLIER_FRACTION = 0.9
# Weight of the parent taxon's estimate, as a pseudo-count of records.
_PARENT_WEIGHT = 1.5
# Clamp log mass so that predictions stay positive and finite.
_MAX_LOG = 700


def extract_body_sizes(measurements: DataFrame) -> DataFrame:
    """Return the median ``length_mm`` and ``mass_g`` for each record that has a length.

    ``measurements`` is the output of ``extract_numeric_measurements``.
    """
    measurements = measurements.filter(
        "value_num > 0 AND (type = 'length' AND unit = 'mm' OR type = 'mass' AND unit = 'g')"
    )
    histogram = materialize(measurements.groupBy("id", "type", "value_num").count())
    medians = OrderedGroups.measured_on(histogram, ["id", "type"]).medians(
        histogram, "value_num", "count"
    )
    size_aggs = aliased_columns(
        length_mm="max(median) FILTER (WHERE type = 'length')",
        mass_g="max(median) FILTER (WHERE type = 'mass')",
    )
    return medians.groupBy("id").agg(*size_aggs).filter("length_mm IS NOT NULL")


def impute_mass(body_sizes: DataFrame, held_out: str = "false") -> DataFrame:
    """Return ``predicted_mass_g`` for records that have no mass or match ``held_out``.

    ``body_sizes`` must contain ``id``, ``length_mm``, ``mass_g`` and the ``taxon`` facet.
    """
    taxon_keys_sql = ", ".join(f"'{rank}:' || taxon.{rank}" for rank in LINEAGE_COLUMNS)
    body_sizes = materialize(
        body_sizes.selectExpr(
            "id",
            "length_mm",
            "mass_g",
            f"({held_out}) OR mass_g IS NULL AS asked",
            f"array_compact(array('all', {taxon_keys_sql})) AS lineage",
        )
    )
    training = with_columns(
        body_sizes.filter("NOT asked"), x="ln(length_mm)", y="ln(mass_g)"
    )
    exponent = _fit_allometric_exponent(training)
    intercepts = with_columns(training, taxon="explode(lineage)").groupBy("taxon")
    intercepts = intercepts.agg(
        *aliased_columns(
            n="count(*)", build=f"approx_percentile(y - {exponent}D * x, 0.5)"
        )
    )

    to_predict = body_sizes.filter("asked")
    lineage_taxa = (
        to_predict.select("lineage")
        .distinct()
        .selectExpr("lineage", "posexplode(lineage) AS (depth, taxon)")
    )
    shrinkage_sql = f"(step.n * step.build + {_PARENT_WEIGHT}D * above) / (step.n + {_PARENT_WEIGHT}D)"
    intercept_sql = f"""aggregate(
        sort_array(collect_list(struct(depth, n, build))), double(NULL),
        (above, step) -> coalesce({shrinkage_sql}, step.build)
    )"""
    lineage_intercepts = materialize(
        lineage_taxa.join(intercepts, "taxon")
        .groupBy("lineage")
        .agg(*aliased_columns(build=intercept_sql))
    )
    log_mass = (
        f"least(greatest(build + {exponent}D * ln(length_mm), -{_MAX_LOG}), {_MAX_LOG})"
    )
    return to_predict.join(lineage_intercepts, "lineage", "left").selectExpr(
        "id",
        "length_mm",
        "mass_g",
        f"if(build IS NULL, NULL, exp({log_mass})) AS predicted_mass_g",
    )


def _fit_allometric_exponent(training: DataFrame) -> float:
    """Fit the slope of log mass on log length, then refit without the largest residuals."""
    slope, intercept = training.selectExpr(
        "regr_slope(y, x)", "regr_intercept(y, x)"
    ).first()
    if slope is None:
        return _ISOMETRIC_EXPONENT
    residuals = with_columns(training, error=f"abs(y - {slope}D * x - {intercept}D)")
    (threshold,) = residuals.selectExpr(
        f"approx_percentile(error, {_INLIER_FRACTION})"
    ).first()
    (trimmed_slope,) = (
        residuals.filter(f"error <= {threshold}D")
        .selectExpr("regr_slope(y, x)")
        .first()
    )
    return slope if trimmed_slope is None else trimmed_slope
