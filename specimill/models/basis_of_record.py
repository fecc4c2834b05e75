"""Predict the basis of record from how a record's other fields are populated.

Specimens have catalogue numbers and old dates, sensors have no collector, and samples have depths.
A naive Bayes model over such features trains in one pass and is deterministic.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.functions.text import folded, is_filled, number, empty_if_null, trimmed
from specimill.runtime.workspace import materialize

# One column per group that tends to be populated together, to avoid double-counting features.
_FEATURE_COLUMNS = (
    "sex",
    "life_stage",
    "type_status",
    "individual_count",
    "decimal_latitude",
    "country_code",
    "locality",
    "minimum_elevation_in_meters",
    "minimum_depth_in_meters",
    "kingdom",
    "family",
    "associated_media",
    "recorded_by",
    "catalog_number",
)
_NUM_HASH_FEATURES = 1 << 14


def predict_basis(records: DataFrame, held_out: str = "false") -> DataFrame:
    """Return ``(id, label, predicted, confidence)`` for the unlabelled and held-out records.

    ``records`` must have the raw columns and the ``basic`` struct. The model is trained on all
    labelled records for which the condition ``held_out`` is false.
    """
    examples = materialize(
        records.selectExpr(
            "id",
            "basic.basis_of_record AS label",
            f"({held_out}) OR basic.basis_of_record IS NULL AS asked",
            f"{_feature_tokens_sql()} AS habits",
        )
    )
    train_df = examples.filter("NOT asked")
    inference_df = examples.filter("asked")
    # Safe to collect: the labels come from a controlled vocabulary.
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if not labels:
        return inference_df.selectExpr(
            "id", "label", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    indexed_df = StringIndexerModel.from_labels(labels, "label", "label_no").transform(
        train_df
    )
    hashing_tf = HashingTF(
        inputCol="habits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    model = Pipeline(
        stages=[hashing_tf, NaiveBayes(labelCol="label_no", smoothing=0.01)]
    ).fit(indexed_df)
    return model.transform(inference_df).select(
        "id",
        "label",
        F.lit(labels)[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _feature_tokens_sql() -> str:
    dates = "concat_ws(' ', event_date, event_year)"
    features = {column: is_filled(column) for column in _FEATURE_COLUMNS} | {
        "decade": f"regexp_extract({dates}, '([0-9]{{3}})[0-9]')",
        "timed": "contains(event_date, ':')",
        "uncertainty": f"floor(log2({number(trimmed('coordinate_uncertainty_in_meters'))}))",
        "establishment": folded("establishment_means"),
    }
    tokens = (
        f"'{name}=' || {empty_if_null(f'string({value})')}"
        for name, value in features.items()
    )
    return f"array({', '.join(tokens)})"
