"""Test the models on extreme inputs and check for leakage from holdout data."""

from collections import Counter

import pytest

from specimill.models import bioregions
from specimill.models.distribution import score_cells
from specimill.models.georeference import georeference
from specimill.queries import predictions
from tests.compare import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_reference_sql,
    read_table_rows,
)
from tests.odd_tables import write_edge_case_tables, write_table


def compute_region_labels(
    spark, communities: list[range], num_regions: int
) -> list[int]:
    rows = [
        (True, float(cell // 20 * 5), float(cell % 20 * 5), species)
        for cell, community in enumerate(communities)
        for species in community
    ]
    schema = "mappable boolean, latitude double, longitude double, species_key bigint"
    regions_df = bioregions.find_bioregions(
        spark.createDataFrame(rows, schema), num_regions
    )
    return [row.region for row in sorted(regions_df.collect())]


def test_each_species_has_distinct_feature_index(spark):
    communities_df = spark.range(3).selectExpr(
        "id AS community",
        "1L AS cells",
        "sequence(id * 100000, id * 100000 + 99999) AS keys",
    )
    vectors = [
        row.features
        for row in bioregions.build_species_vectors(communities_df).collect()
    ]
    assert len({index for vector in vectors for index in vector.indices}) == 300_000


def test_identical_communities_share_region_with_fewer_cells_than_regions(spark):
    first, second, other = compute_region_labels(
        spark, [range(10), range(10), range(5, 15)], 8
    )
    assert first == second != other


def test_skewed_input_fills_every_region_with_at_most_half_the_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(bioregions, "_TOLERATED_SHARES", (2,))
    similar = [[*range(30), 100 + n] for n in range(100)]
    outliers = [range(1000 * n, 1000 * n + 10) for n in range(1, 9)]
    sizes = Counter(compute_region_labels(spark, similar + outliers, 8))
    assert set(sizes) == set(range(8)) and max(sizes.values()) <= 54


@pytest.fixture(scope="module")
def altered_dir(tmp_path_factory, odd_dir):
    """Return a factory that writes the edge-case tables with per-row overrides in one table."""

    def write_tables(table: str, get_overrides) -> str:
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("altered"))
        write_table(
            data_dir,
            table,
            [row | get_overrides(row) for row in read_table_rows(odd_dir, table)],
        )
        return str(data_dir)

    return write_tables


def assert_same_predictions(spark, query, dirs, keys: list[str], *columns: str) -> None:
    before, after = (
        group_rows(collect_rows(query(spark, str(data_dir))), *keys)
        for data_dir in dirs
    )
    assert before and before.keys() == after.keys()
    for key, (row,) in before.items():
        assert [after[key][0][c] for c in columns] == pytest.approx(
            [row[c] for c in columns]
        )


def get_holdout_ids(data_dir) -> set[str]:
    return {
        row["id"]
        for row in run_reference_sql(data_dir, "kept_records")
        if row["dataset_key"] % 5 == 0
    }


def test_holdout_basis_of_record_does_not_affect_predictions(
    spark, odd_dir, altered_dir
):
    holdout_ids = get_holdout_ids(odd_dir)
    overrides = {"basis_of_record": "HumanObservation"}
    dirs = odd_dir, altered_dir(
        "occurrences", lambda row: overrides if row["id"] in holdout_ids else {}
    )
    query = predictions.predict_basis_of_record
    assert_same_predictions(spark, query, dirs, ["id"], "predicted", "confidence")


def test_holdout_masses_do_not_affect_predictions(spark, odd_dir, altered_dir):
    holdout_ids = get_holdout_ids(odd_dir)

    def override_holdout_mass(row: dict) -> dict:
        is_holdout_mass = (
            row["coreid"] in holdout_ids and row["measurement_type"] == "mass"
        )
        return {"measurement_value": "777"} if is_holdout_mass else {}

    dirs = odd_dir, altered_dir("measurements", override_holdout_mass)
    query = predictions.impute_body_mass
    assert_same_predictions(spark, query, dirs, ["id"], "predicted_mass_g")


def test_holdout_coordinates_do_not_affect_predictions(spark):
    def predict(offset: int) -> list[dict]:
        occurrences_df = spark.range(60).selectExpr(
            "id",
            "'Lake ' || id % 7 AS locality",
            "'AA' AS country_code",
            f"id % 7 + id / 100 + if(id % 5 = 0, {offset}, 0) AS latitude",
            "3D AS longitude",
            "true AS mappable",
            "array('SEX_INVALID') AS issues",
        )
        return collect_rows(georeference(occurrences_df, held_out="id % 5 = 0"))

    assert len(baseline := predict(0)) == 12
    assert_same_rows(predict(40), baseline)


def test_holdout_presences_do_not_affect_suitability(spark):
    def score(offset: int) -> list[dict]:
        occurrences_df = spark.range(200).selectExpr(
            "double(id % 20) AS latitude",
            "double(id DIV 20) AS longitude",
            "true AS mappable",
            "100D AS elevation_m",
            f"(id DIV 100 + if(id % 5 = 0, {offset}, 0)) % 2 AS species_key",
        )
        return collect_rows(
            score_cells(occurrences_df, held_out="cell_lat % 5 = 0").drop("present")
        )

    assert len(baseline := score(0)) == 2 * 40
    assert_same_rows(score(1), baseline)
