"""Check queries against hand-computed statistics for the occurrence series in ``worked_tables``."""

import math
from datetime import date

from specimill.queries import biodiversity, interpretation, quality
from tests.compare import assert_leading_columns, only_on

KM_PER_DEGREE = math.radians(6371)

EXPECTED = {
    quality.geographic_outliers: [("far", 4, 48.0, 60.0, 10, 40 * KM_PER_DEGREE)],
    # r0 and r3 share a dataset and are 1.8 km apart, so they are linked only transitively via r2.
    quality.duplicate_record_clusters: [(id, "r0", 3, 2) for id in ("r0", "r2", "r3")],
    quality.measurement_outliers: [
        ("s1", 1, 4, "length", "mm", 100.0, 13.5, 2.0, 0.6745 * 86.5 / 2)
    ],
    quality.unmatched_name_suggestions: [
        ("Ous rara", 1, 1, 6, "Aus rara", 1),
        ("Ous rara", 2, 1, 7, "Aus rare", 2),
    ],
    biodiversity.species_seasonality: [
        (4, "N", 9, 10, 33, 365, 1),
        (6, "N", 5, 10, 10, 12, 1),
    ],
    # Aus communis accounts for three of eight records in 2001 and all in the next four years.
    biodiversity.species_yearly_trend: [(4, 9, 5, 0.875, 2002, 0.125)],
    biodiversity.species_cooccurrence: [(4, 6, 2, 9, 5, 2 / 12, 2 * 12 / (9 * 5))],
    biodiversity.species_trait_summary: [
        (4, "FEMALE", "length", "mm", 7, 1, 10.0, 16.0, 13.0, 13.0, math.sqrt(28 / 6)),
        (4, "", "length", "mm", 1, 1, 100.0, 100.0, 100.0, 100.0, None),
        (4, "", "length", "cm", 1, 1, 1.0, 1.0, 1.0, 1.0, None),
    ],
    biodiversity.collector_trips: [
        ("ann lee", date(2001, 1, 10), date(2001, 1, 12), 2, 2, 0, KM_PER_DEGREE / 2),
        ("ann lee", date(2001, 1, 16), date(2001, 1, 16), 1, 1, 0, None),
        ("bo", date(2001, 1, 10), date(2001, 1, 10), 1, 1, 0, None),
    ],
    biodiversity.grid_diversity: [
        (0, 60, 5, 2, -0.2 * math.log(0.2) - 0.8 * math.log(0.8), 2.0, 0.6),
        (1, 60, 2, 2, math.log(2), 3.0, 0.6),
        *[(latitude, 60, 1, 1, 0.0, 1.0, 0.1) for latitude in (*range(2, 9), 48)],
    ],
}


@only_on("series", *EXPECTED)
def test_matches_hand_computed_result(query, outcome):
    assert_leading_columns(outcome.rows, EXPECTED[query])


@only_on("series", interpretation.apply_custom_facet)
def test_deduplicates_repeated_collectors(outcome):
    actual = {row["id"]: (row["collectors"], row["issues"]) for row in outcome.rows}
    assert actual["s0"] == ("Ann Lee|Bo", "COLLECTOR_REPEATED")
    assert actual["s1"] == ("ANN LEE", "")
    assert actual["s3"] == ("", "")
