"""Test that models score the expected rows and outperform naive baselines on held-out data."""

import math
from collections import Counter
from itertools import combinations
from statistics import fmean, median

import pytest

from specimill.queries import predictions
from tests.compare import parametrize_queries, group_rows, is_blank, run_reference_sql

# The edge-case tables are too small to train on, so only row selection is checked on them.
TRAINING_SCALE_FACTOR = "sf0.01"


def index_by_id(rows) -> dict:
    return {row["id"]: row for row in rows}


def haversine_km(point_a: tuple, point_b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 12742 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))


def group_species_by_cell(data_dir, degrees: int) -> dict:
    rows = run_reference_sql(data_dir, "mapped_species")
    cells = group_rows(
        (
            r | {"cell": (r["latitude"] // degrees, r["longitude"] // degrees)}
            for r in rows
        ),
        "cell",
    )
    return {
        cell: {row["species_key"] for row in cell_rows}
        for cell, cell_rows in cells.items()
    }


@parametrize_queries(predictions.predict_basis_of_record, also=[TRAINING_SCALE_FACTOR])
def test_basis_of_record(tables, outcome):
    records = index_by_id(run_reference_sql(outcome.data_dir, "kept_records"))
    labels = {
        row["id"]: row["basis_of_record"]
        for row in run_reference_sql(outcome.data_dir, "interpret_basic")
    }
    expected = {
        id: label
        for id, label in labels.items()
        if not label or records[id]["dataset_key"] % 5 == 0
    }
    train_counts = Counter(label for id, label in labels.items() if id not in expected)
    assert sorted((row["id"], row["label"]) for row in outcome.rows) == sorted(
        expected.items()
    )
    assert all(
        row["predicted"] in train_counts and 0 <= row["confidence"] <= 1
        for row in outcome.rows
    )
    if tables == TRAINING_SCALE_FACTOR:
        labelled = [row for row in outcome.rows if row["label"]]
        baseline_errors = sum(
            row["label"] != max(train_counts, key=train_counts.get) for row in labelled
        )
        assert (
            sum(row["label"] != row["predicted"] for row in labelled)
            <= 0.5 * baseline_errors
        )


@parametrize_queries(predictions.georeference_localities, also=[TRAINING_SCALE_FACTOR])
def test_georeferencing(tables, outcome):
    raw_records = index_by_id(run_reference_sql(outcome.data_dir, "kept_records"))
    records = index_by_id(
        row | {"held_out": row["mappable"] and (row["year"] or 1) % 5 == 0}
        for row in run_reference_sql(outcome.data_dir, "interpreted_occurrences")
        if row["country_code"]
        and "DERIVED" not in row["issues"]
        and not is_blank(raw_records[row["id"]]["locality"])
    )
    train_by_country = group_rows(
        (r for r in records.values() if r["mappable"] and not r["held_out"]),
        "country_code",
    )
    expected = [
        r
        for r in records.values()
        if (r["held_out"] or r["latitude"] is None)
        and r["country_code"] in train_by_country
    ]
    assert sorted((r["id"], r["held_out"]) for r in outcome.rows) == sorted(
        (r["id"], r["held_out"]) for r in expected
    )
    assert all(
        abs(r["predicted_latitude"]) <= 90 and abs(r["predicted_longitude"]) <= 180
        for r in outcome.rows
    )
    if tables == TRAINING_SCALE_FACTOR:
        errors, baseline_errors = [], []
        for row in (records[r["id"]] | r for r in outcome.rows if r["held_out"]):
            point, train_rows = (row["latitude"], row["longitude"]), train_by_country[
                row["country_code"]
            ]
            centroid = tuple(
                fmean(r[axis] for r in train_rows) for axis in ("latitude", "longitude")
            )
            errors.append(
                haversine_km(
                    point, (row["predicted_latitude"], row["predicted_longitude"])
                )
            )
            baseline_errors.append(haversine_km(point, centroid))
        assert median(errors) <= 0.4 * median(baseline_errors)


@parametrize_queries(
    predictions.species_distribution_model, also=[TRAINING_SCALE_FACTOR]
)
def test_distribution_model(tables, outcome):
    cells = group_species_by_cell(outcome.data_dir, 1)
    held_out = {cell for cell in cells if (cell[0] + 2 * cell[1]) % 5 == 0}
    occupancy = Counter(
        species for cell in cells.keys() - held_out for species in cells[cell]
    )
    modelled_species = [
        s
        for s, count in occupancy.items()
        if count >= max(10, (len(cells) - len(held_out)) / 50)
    ]
    expected = [
        (species, *cell, species in cells[cell])
        for species in modelled_species
        for cell in held_out
    ]
    assert sorted(tuple(row.values())[:4] for row in outcome.rows) == sorted(expected)
    assert all(0 <= row["suitability"] <= 1 for row in outcome.rows)
    if tables == TRAINING_SCALE_FACTOR:
        auc_scores = []
        for rows in group_rows(outcome.rows, "species_key").values():
            present, absent = (
                [r["suitability"] for r in rows if r["present"] is p]
                for p in (True, False)
            )
            if present and absent:
                auc_scores.append(
                    fmean((p > a) + (p == a) / 2 for p in present for a in absent)
                )
        assert fmean(auc_scores) >= 0.65


@parametrize_queries(predictions.cluster_bioregions, also=[TRAINING_SCALE_FACTOR])
def test_bioregions(tables, outcome):
    cells = {
        cell: species_keys
        for cell, species_keys in group_species_by_cell(outcome.data_dir, 5).items()
        if len(species_keys) >= 10
    }
    assert sorted(tuple(row.values())[:3] for row in outcome.rows) == sorted(
        (*c, len(cells[c])) for c in cells
    )
    if tables == TRAINING_SCALE_FACTOR:
        regions = {
            (row["cell_y"], row["cell_x"]): row["region"] for row in outcome.rows
        }
        sizes = Counter(regions.values())
        assert set(sizes) == set(range(8)) and max(sizes.values()) <= len(cells) / 2
        similarities = {True: [], False: []}
        for a, b in combinations(cells, 2):
            similarities[regions[a] == regions[b]].append(
                len(cells[a] & cells[b]) / len(cells[a] | cells[b])
            )
        assert fmean(similarities[True]) >= 1.5 * fmean(similarities[False])


@parametrize_queries(predictions.impute_body_mass, also=[TRAINING_SCALE_FACTOR])
def test_body_mass(tables, outcome):
    records = index_by_id(run_reference_sql(outcome.data_dir, "kept_records"))
    measurements = [
        row
        for row in run_reference_sql(outcome.data_dir, "interpret_measurements")
        if (row["value_num"] or 0) > 0
    ]

    def compute_medians(trait: str, unit: str) -> dict:
        by_id = group_rows(
            (
                m
                for m in measurements
                if (m["type"].lower(), m["unit"]) == (trait, unit)
            ),
            "id",
        )
        return {id: median(m["value_num"] for m in rows) for id, rows in by_id.items()}

    lengths = compute_medians("length", "mm")
    masses = compute_medians("mass", "g")
    expected_ids = {
        id for id in lengths if id not in masses or records[id]["dataset_key"] % 5 == 0
    }
    assert sorted(row["id"] for row in outcome.rows) == sorted(expected_ids)
    for row in outcome.rows:
        assert (row["length_mm"], row["mass_g"]) == pytest.approx(
            (lengths[row["id"]], masses.get(row["id"]))
        )
        assert 0 < row["predicted_mass_g"] < math.inf
    if tables == TRAINING_SCALE_FACTOR:
        baseline_mass = median(masses[id] for id in lengths.keys() - expected_ids)
        labelled = [row for row in outcome.rows if row["mass_g"]]
        error = median(
            abs(math.log(row["predicted_mass_g"] / row["mass_g"])) for row in labelled
        )
        assert error <= 0.4 * median(
            abs(math.log(baseline_mass / row["mass_g"])) for row in labelled
        )
