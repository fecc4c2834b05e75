"""Test sketches against their error bounds and convex hulls against a brute-force reference."""

from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

from specimill.queries import biodiversity, discovery
from tests.compare import (
    assert_same_rows,
    parametrize_queries,
    group_rows,
    is_blank,
    run_reference_sql,
    read_table_rows,
)


@parametrize_queries(discovery.approx_species_counts)
def test_species_counts_within_error_bounds(outcome):
    grouping_sets = {
        "COUNTRY_YEAR": (1, 1),
        "COUNTRY": (1, None),
        "YEAR": (None, 1),
        "ALL": (None, None),
    }
    expanded_rows = [
        {
            "group": (
                level,
                by_country and row["country_code"],
                by_year and row["year"],
            ),
            **row,
        }
        for row in run_reference_sql(outcome.data_dir, "interpreted_occurrences")
        if None not in (row["country_code"], row["year"], row["species_key"])
        for level, (by_country, by_year) in grouping_sets.items()
    ]
    groups = group_rows(expanded_rows, "group")
    assert len(outcome.rows) == len(groups)
    for row in outcome.rows:
        records = groups[row["level"], row["country_code"], row["year"]]
        species_count = len(group_rows(records, "species_key"))
        assert row["records"] == len(records)
        assert abs(row["species_estimate"] - species_count) <= 0.05 * species_count


@parametrize_queries(discovery.approx_measurement_quantiles, also=["sf0.01"])
def test_quantiles_within_rank_error_bounds(outcome):
    measurements = [
        {"group": (row["type"].lower(), row["unit"] or ""), "value": row["value_num"]}
        for row in run_reference_sql(outcome.data_dir, "interpret_measurements")
        if row["value_num"] is not None
    ]
    groups = group_rows(measurements, "group")
    assert len(outcome.rows) == len(groups)
    for row in outcome.rows:
        values = sorted(
            measurement["value"] for measurement in groups[row["type"], row["unit"]]
        )
        assert (row["items"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02}"]
            tolerance = 0.001 * len(values) + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


@parametrize_queries(discovery.approx_frequent_names, also=["sf0.1"])
def test_frequent_name_counts_within_error_bounds(outcome):
    raw_names = (
        row["scientific_name"]
        for row in read_table_rows(outcome.data_dir, "occurrences")
    )
    name_counts = Counter(
        name.strip(" \t\r\n") for name in raw_names if not is_blank(name)
    )
    error_bound = 0.001 * name_counts.total()
    assert {name for name in name_counts if name_counts[name] >= 2 * error_bound} <= {
        row["scientific_name"] for row in outcome.rows
    }
    for row in outcome.rows:
        exact_count = name_counts[row["scientific_name"]]
        assert (
            exact_count >= error_bound
            and abs(row["estimated_rows"] - exact_count) <= error_bound
        )
        assert row["total_rows"] == name_counts.total()


@parametrize_queries(discovery.approx_dataset_overlap, also=["sf0.01"])
def test_dataset_overlap_approximates_jaccard_similarity(outcome):
    rows = run_reference_sql(outcome.data_dir, "interpreted_occurrences")
    rows_by_dataset = group_rows(
        (r for r in rows if r["species_key"] and r["record_day"]), "dataset_key"
    )
    species_days = {
        key: set(group_rows(dataset_rows, "species_key", "record_day"))
        for key, dataset_rows in rows_by_dataset.items()
    }
    reported_pairs = {(row["dataset_a"], row["dataset_b"]): row for row in outcome.rows}
    assert len(reported_pairs) == len(outcome.rows)
    for a, b in combinations(sorted(species_days), 2):
        similarity = len(species_days[a] & species_days[b]) / len(
            species_days[a] | species_days[b]
        )
        if row := reported_pairs.pop((a, b), None):
            assert (row["finds_a"], row["finds_b"]) == (
                len(species_days[a]),
                len(species_days[b]),
            )
            assert (
                similarity >= 0.3
                and abs(row["similarity_estimate"] - similarity) <= 0.1
            )
        else:
            assert similarity < 0.5
    assert not reported_pairs


def hull_area(coordinates: set) -> float:
    """Compute the convex hull area using a brute-force edge search and the shoelace formula.

    An edge is on the hull if every other point lies to its left or between its endpoints.
    """
    points = [
        (int(Fraction(x) * 2**80), int(Fraction(y) * 2**80)) for x, y in coordinates
    ]

    def is_hull_edge(a, b) -> bool:
        cross_products = (
            (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
            for c in points
        )
        return all(
            cross > 0 or cross == 0 and min(a, b) <= c <= max(a, b)
            for cross, c in zip(cross_products, points)
        )

    return (
        sum(
            a[0] * b[1] - a[1] * b[0]
            for a, b in permutations(points, 2)
            if is_hull_edge(a, b)
        )
        / 2**161
    )


@parametrize_queries(biodiversity.species_range_size)
def test_range_sizes_match_brute_force(outcome):
    expected = []
    for species_key, rows in group_rows(
        run_reference_sql(outcome.data_dir, "mapped_species"), "species_key"
    ).items():
        coordinates = set(group_rows(rows, "longitude", "latitude"))
        expected.append(
            {
                "species_key": species_key,
                "records": len(rows),
                "places": len(coordinates),
                "occupied_cells": len(
                    {(x * 64 // 1, y * 64 // 1) for x, y in coordinates}
                ),
                "min_latitude": min(y for _, y in coordinates),
                "max_latitude": max(y for _, y in coordinates),
                "hull_area": hull_area(coordinates),
            }
        )
    assert_same_rows(outcome.rows, expected)
