"""Tests for the wide trait table, using synthetic measurements and hand-computed results."""

import pytest

from specimill.plans.trait_table import Trait, TraitTable
from specimill.sources.tables import SCHEMAS

TRAITS = [
    Trait("Wing span", "span_cm", {"cm": 1, "m": 100}),
    Trait("mass", "mass_g", {"g": 1}),
]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_computes_unit_normalized_medians_and_quarantines_invalid_rows(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    rows = [
        ("a", "wing span", "10", "cm"),
        ("a", " WING SPAN", " 0.25", "m "),
        ("a", "mass", "heavy", "g"),
        ("a", "colour", "3", "g"),
        *[("b", "mass", "5", "G")] * 2,
        ("b", "mass", "5", None),
        ("b", "wing span", "1e307", "m"),
        ("c", "mass", None, "g"),
        ("unkept", "mass", "1", "g"),
        *[("logger", "mass", str(-n), "g") for n in [*range(100), 99, 99]],
    ]
    measurements_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["measurements"]
    )
    records_df = spark.sql(
        "VALUES ('a', 1L), ('b', 2L), ('c', 3L), ('logger', 4L) t(id, dataset_key)"
    )
    table = TraitTable(spark, str(tmp_path), TRAITS)
    table.write(records_df, measurements_df)

    assert table.wide.read().columns[2:4] == ["span_cm", "mass_g"]
    assert sorted(table.wide.read().collect()) == [
        ("a", 1, 17.5, None, 2, 1),
        ("b", 2, None, None, 0, 4),
        ("logger", 4, None, -50.5, 102, 0),
    ]
    assert sorted(table.quarantine.read().collect()) == [
        ("a", "mass_g", "heavy", "g", "NOT_A_NUMBER", 1),
        ("b", "mass_g", "5", "", "UNKNOWN_UNIT", 1),
        ("b", "mass_g", "5", "G", "UNKNOWN_UNIT", 2),
        ("b", "span_cm", "1e307", "m", "OUT_OF_RANGE", 1),
    ]


@pytest.mark.parametrize(
    "traits",
    [[], [Trait("x", "ID", {"g": 1})], [*TRAITS, Trait("MASS", "other", {"g": 1})]],
)
def test_rejects_empty_traits_and_duplicate_types_or_columns(traits):
    with pytest.raises(ValueError):
        TraitTable(None, "unused", traits)
