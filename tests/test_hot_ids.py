"""Test that operators avoid shuffle skew when a third of the rows share one placeholder ID."""

import pytest
from pyspark.sql import DataFrame

from specimill.analytics.identifiers import id_conflicts, orphan_rows
from specimill.operators.cogroup import cogroup_with_counts, key_by_id
from specimill.operators.identity import latest_per_key, unique_ids
from specimill.operators.verbatim import nest_extensions, build_records_from_tables
from specimill.runtime.workspace import materialize
from specimill.terms import CONTENT_COLUMNS, EXTENSION_COLUMNS, MULTIMEDIA
from tests.shuffles import COPIES, create_large_scale_session, find_skewed_shuffles


def build_media_extension(df: DataFrame) -> dict[str, DataFrame]:
    column_exprs = (
        f"string(n) AS {column}" for column in EXTENSION_COLUMNS[MULTIMEDIA]
    )
    return {MULTIMEDIA: df.selectExpr("id AS coreid", *column_exprs, "harvested_at")}


OPERATORS = {
    "unique_ids": unique_ids,
    "keep_one": lambda df: unique_ids(df, "keep_one"),
    "latest": lambda df: latest_per_key(df, ["id"], ["n"]),
    "conflicts": id_conflicts,
    "orphans": lambda df: orphan_rows(df, build_media_extension(df)),
    "cogroup": lambda df: cogroup_with_counts(
        key_by_id(df, "core", ["scientific_name"])
    ),
    "records": lambda df: build_records_from_tables(df, build_media_extension(df)),
    "nesting": lambda df: nest_extensions(
        df, build_media_extension(df.filter("n < 90")), ids_repeat=True
    ),
}


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    df = create_large_scale_session(spark).range(0, 3 * COPIES, 1, 8).toDF("n")
    column_exprs = (f"string(n % 5) AS {column}" for column in CONTENT_COLUMNS)
    timestamp_expr = "TIMESTAMP_NTZ '2025-03-01 00:00:00' AS harvested_at"
    id_expr = "if(n % 3 = 0, 'unknown', string(n)) AS id"
    return materialize(df.selectExpr("n", id_expr, *column_exprs, timestamp_expr))


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_aggregated_before_shuffle_or_split_after(crowded, name):
    assert find_skewed_shuffles(lambda: OPERATORS[name](crowded)) == []


def test_detects_unsplit_skewed_partition(crowded):
    assert len(find_skewed_shuffles(lambda: crowded.repartition("id"))) == 1
