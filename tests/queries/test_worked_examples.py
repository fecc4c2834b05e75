"""Check queries against hand-computed results for the small dataset in ``worked_tables``."""

import math
from datetime import date
from functools import partial

from specimill.queries import (
    biodiversity,
    discovery,
    indexing,
    interpretation,
    quality,
    records,
    streams,
)
from tests.compare import assert_leading_columns, group_rows, only_on
from tests.odd_tables import TAXA
from tests.worked_tables import make_timestamp

PHOTO = "http://m.example/p.jpg"
SOUND = "http://m.example/s.WAV?x=1"
NULL_VALUES = (None,) * 6
RECORD_A_TERMS = "basisOfRecord,datasetKey,eventDate,individualCount,scientificName"
HUMAN_OBSERVATION = "HUMAN_OBSERVATION"
DAY_OF_A = date(2001, 5, 1)
START_OF_B = date(2003, 1, 1)
START_OF_D = date(2001, 12, 30)
RECORD_A_MEDIA = f" {PHOTO}|IMAGE/PNG|||\n{PHOTO}||front||CC0"
RECORD_A_MEASUREMENTS = "length| 1e3|mm||2019/2020\nmass|1,5|g|scale|soon"
TAXON_NAMES = {key: name for key, _, _, name, _, _ in TAXA}
AUS_LINEAGE = "Animalia|Aidae|Aus"
DERIVED = "COUNTRY_DERIVED"
DETAILS_OF_C = "ELEVATION_INVALID,UNCERTAINTY_INVALID"

# Expected values for the leading columns of each result row, by query.
EXPECTED = {
    records.unique_ids: [
        ("a", 1, "Aus communis", "2001-05-01", " Elm  Marsh ", 2, make_timestamp(9)),
        ("b", 1, "Aus communis var. minor", "2003", None, 1, make_timestamp(10, 1)),
        ("c", 2, "Aus rara", "2001-05-09/03", None, 1, make_timestamp(9)),
        ("d", 2, "Aus rara", "2001-12-30/2002-01-02", None, 1, make_timestamp(9, 10)),
        ("e", 2, "Aus communis", None, None, 1, make_timestamp(9, 20)),
    ],
    interpretation.facets_side_by_side: [
        ("a", "", "", DERIVED, "", "", "MEASUREMENT_DATE_INVALID"),
        (
            "b",
            "SEX_INVALID",
            "",
            DERIVED,
            "",
            "MEDIA_URL_INVALID",
            "MEASUREMENT_INCOMPLETE",
        ),
        ("c", "SEX_INVALID", "DATE_INVALID", f"{DERIVED},{DETAILS_OF_C}", "", "", ""),
        ("d", "", "", DERIVED, "", "", ""),
        ("e", "", "", "COUNTRY_MISMATCH", "", "", ""),
    ],
    biodiversity.record_trait_table: [("a", 1, 1000.0, None, None, None, 1, 1)],
    records.id_conflict_report: [("x", "locality", 2, 2, "here", 1)],
    records.orphan_extension_rows: [
        ("Multimedia", "x", "CORE_DROPPED", 1, make_timestamp(9)),
        ("MeasurementOrFact", "nobody", "NO_CORE", 1, make_timestamp(9)),
        ("MeasurementOrFact", "", "BLANK_ID", 1, make_timestamp(9)),
    ],
    records.cogroup_by_id: [
        (
            "a",
            2,
            2,
            2,
            0,
            "Aus communis|Aus communis",
            f" {PHOTO}|{PHOTO}",
            " 1e3|1,5",
            "",
        ),
        ("b", 1, 0, 1, 0, "Aus communis var. minor", "", " ", ""),
        ("c", 1, 1, 0, 0, "Aus rara", PHOTO, "", ""),
        ("d", 1, 0, 0, 3, "Aus rara", "", "", "1|2|3"),
        ("e", 1, 0, 0, 0, "Aus communis", "", "", ""),
        ("x", 2, 1, 0, 0, "", "http://m.example/q.jpg", "", ""),
        ("nobody", 0, 0, 1, 0, "", "", "1", ""),
    ],
    records.merge_with_defaults: [
        ("a", "", 1, "HUMAN_OBSERVATION", None, date(2001, 5, 1), 2, ""),
        (
            "b",
            "media",
            1,
            "HUMAN_OBSERVATION",
            None,
            date(2003, 1, 1),
            0,
            "SEX_INVALID",
        ),
        ("c", "basic,temporal", 2, None, None, None, 1, ""),
        ("d", "basic,media", 2, None, None, date(2001, 12, 30), 0, ""),
        ("e", "basic,media,temporal", 2, None, None, None, 0, ""),
        ("x", "basic,temporal,verbatim", None, None, None, None, 1, ""),
    ],
    records.record_history: [
        ("a", 1, None, make_timestamp(9), None),
        ("b", 1, None, make_timestamp(10, 1), None),
        ("c", 1, None, make_timestamp(9), None),
        ("d", 1, None, make_timestamp(9, 10), make_timestamp(2, day=30)),
        ("d", 2, 3, make_timestamp(3, day=30), None),
        ("e", 1, None, make_timestamp(9, 20), None),
    ],
    interpretation.parse_event_dates: [
        ("2001-05-01", 2, date(2001, 5, 1), date(2001, 5, 1), "DAY", 2001, 5, 1),
        ("2003", 1, date(2003, 1, 1), date(2003, 12, 31), "YEAR", 2003, None, None),
        ("2001-05-09/03", 1, *NULL_VALUES),
        (
            "2001-12-30/2002-01-02",
            1,
            date(2001, 12, 30),
            date(2002, 1, 2),
            "RANGE",
            *NULL_VALUES[:3],
        ),
    ],
    interpretation.interpret_multimedia: [
        ("a", 1, PHOTO, "IMAGE", "image/png", None, None, None, ""),
        ("b", 1, SOUND, "SOUND", "audio/wav", None, None, None, "MEDIA_URL_INVALID"),
        ("c", 1, PHOTO, "IMAGE", "image/jpeg", None, None, "CC0", ""),
        *[(id, 0, *NULL_VALUES, "") for id in "de"],
    ],
    interpretation.interpret_measurements: [
        (
            "a",
            1,
            "length",
            "1e3",
            "mm",
            1000.0,
            None,
            date(2019, 1, 1),
            "MEASUREMENT_DATE_INVALID",
        ),
        ("a", 2, "mass", "1,5", "g", None, "scale", None, "MEASUREMENT_DATE_INVALID"),
        ("b", 0, *NULL_VALUES, "MEASUREMENT_INCOMPLETE"),
        *[(id, 0, *NULL_VALUES, "") for id in "cde"],
    ],
    interpretation.interpret_place_details: [
        ("a", "Elm  Marsh", 50.0, 10.0, None, ""),
        ("b", None, 5.0, None, 7.0, ""),
        ("c", None, None, None, None, "ELEVATION_INVALID,UNCERTAINTY_INVALID"),
        *[(id, None, None, None, None, "") for id in "de"],
    ],
    quality.records_by_basis_and_year: [
        ("HUMAN_OBSERVATION", 2001, 1, 0, 3),
        ("HUMAN_OBSERVATION", 2003, 1, 1, None),
        (None, 2001, 1, 0, None),
        (None, None, 2, 1, None),
    ],
    quality.dataset_quality_report: [
        (1, 3, 0, 0, 1, 2, 2, 2, 2, 1, 2, 0.0),
        (2, 6, 1, 2, 0, 3, 0, 2, 3, 2, 3, 0.0),
    ],
    quality.issue_counts: [
        (1, "COUNTRY_DERIVED", 2, 1.0, 0.8, "a|b"),
        (1, "MEASUREMENT_DATE_INVALID", 1, 0.5, 0.2, "a"),
        (1, "MEASUREMENT_INCOMPLETE", 1, 0.5, 0.2, "b"),
        (1, "MEDIA_URL_INVALID", 1, 0.5, 0.2, "b"),
        (1, "SEX_INVALID", 1, 0.5, 0.4, "b"),
        (2, "COUNTRY_DERIVED", 2, 2 / 3, 0.8, "c|d"),
        (2, "COUNTRY_MISMATCH", 1, 1 / 3, 0.2, "e"),
        (2, "SEX_INVALID", 1, 1 / 3, 0.4, "c"),
        *[
            (2, f"{field}_INVALID", 1, 1 / 3, 0.2, "c")
            for field in ("DATE", "ELEVATION", "UNCERTAINTY")
        ],
    ],
    quality.unmapped_vocabulary_values: [("sex", "BOTH", 2, 2, "Both!", 1, 1.0)],
    quality.country_mismatch_distance: [("e", "AA", "BB", 3.0)],
    quality.shared_media_urls: [(PHOTO, "m.example", 2, 2, 1, 1, "a")],
    biodiversity.country_species_checklist: [
        ("AA", 4, "Aus communis", 2, 1, 2001, 2003, "a", True),
        ("AA", 6, "Aus rara", 1, 1, None, None, None, False),
        ("BB", 6, "Aus rara", 1, 1, None, None, None, False),
    ],
    biodiversity.spatial_thinning: [
        (4, 62, 140, "b", 15.7, 35.2, 2),
        (6, 48, 164, "c", 12.0, 41.0, 1),
        (6, 48, 124, "d", 12.0, 31.0, 1),
    ],
    biodiversity.species_populations: [
        (4, 31, 70, 1, 2, 2003, 1),
        (6, 24, 62, 1, 1, None, 2),
        (6, 24, 82, 1, 1, None, 2),
    ],
    streams.stream_unique_ids: [
        ("a", "KEPT", 2, make_timestamp(9), make_timestamp(9, 30)),
        ("b", "KEPT", 1, make_timestamp(10, 1), make_timestamp(10, 1)),
        *[
            (id, "KEPT", 1, make_timestamp(9, 10 * n), make_timestamp(9, 10 * n))
            for n, id in enumerate("cde")
        ],
        ("x", "CONFLICT", 2, make_timestamp(9, 20), make_timestamp(9, 40)),
    ],
    streams.stream_harvest_runs: [
        (1, make_timestamp(9), make_timestamp(9, 30), 2, 0),
        (1, make_timestamp(10, 1), make_timestamp(10, 1), 1, 0),
        (2, make_timestamp(9), make_timestamp(9, 40), 6, 1),
    ],
    streams.stream_issue_rates: [
        (1, make_timestamp(9), 2, 0, 0, 0, 0.0),
        (1, make_timestamp(10), 1, 0, 1, 0, 1.0),
        (2, make_timestamp(9), 6, 1, 1, 1, 1 / 6),
    ],
    streams.stream_first_country_records: [
        ("AA", 4, make_timestamp(9), "a", 1, 3),
        ("AA", 6, make_timestamp(9, 10), "d", 2, 1),
        ("BB", 6, make_timestamp(9), "c", 2, 1),
    ],
    indexing.publish_protected_index: [
        ("a", True, 15.5, 35.0, "AA", None, None),
        ("b", True, 15.5, 35.0, "AA", None, None),
        ("c", False, 12.0, 41.0, "BB", None, None),
        ("d", False, 12.0, 31.0, "AA", None, None),
        ("e", True, 12.0, 43.0, "AA", None, None),
    ],
    records.nest_extensions: [
        *[("a", 1, 2, 2, RECORD_A_MEDIA, RECORD_A_MEASUREMENTS)] * 2,
        ("b", 1, 0, 1, None, "length| |||"),
        ("c", 2, 1, 0, f"{PHOTO}||||CC0", None),
        *[("x", 2, 1, 0, "http://m.example/q.jpg||||", None)] * 2,
        *[(id, 2, 0, 0, None, None) for id in "de "],
    ],
    interpretation.interpret_basic: [
        ("a", HUMAN_OBSERVATION, *NULL_VALUES[:4], 3, ""),
        ("b", HUMAN_OBSERVATION, *NULL_VALUES[:5], "SEX_INVALID"),
        ("c", *NULL_VALUES, "SEX_INVALID"),
        *[(id, *NULL_VALUES, "") for id in "de"],
    ],
    interpretation.interpret_temporal: [
        ("a", DAY_OF_A, DAY_OF_A, "DAY", 2001, 5, 1, ""),
        ("b", START_OF_B, date(2003, 12, 31), "YEAR", 2003, None, None, ""),
        ("c", *NULL_VALUES, "DATE_INVALID"),
        ("d", START_OF_D, date(2002, 1, 2), "RANGE", None, None, None, ""),
        ("e", *NULL_VALUES, ""),
    ],
    interpretation.reverse_geocode: [
        ("a", 15.6, 35.1, 1, "AA"),
        ("b", 15.7, 35.2, 1, "AA"),
        ("c", 12.0, 41.0, 1, "BB"),
        ("d", 12.0, 31.0, 1, "AA"),
        ("e", 12.0, 43.0, 1, "BB"),
    ],
    interpretation.interpret_location: [
        ("a", 15.6, 35.1, "AA", "Alpha", "COUNTRY_DERIVED"),
        ("b", 15.7, 35.2, "AA", "Alpha", "COUNTRY_DERIVED"),
        ("c", 12.0, 41.0, "BB", "Beta", "COUNTRY_DERIVED"),
        ("d", 12.0, 31.0, "AA", "Alpha", "COUNTRY_DERIVED"),
        ("e", 12.0, 43.0, "AA", "Alpha", "COUNTRY_MISMATCH"),
    ],
    interpretation.parse_scientific_names: [
        *[(id, "Aus communis", "Aus communis", 2, None) for id in "ae"],
        ("b", "Aus communis var. minor", "Aus communis minor", 3, None),
        *[(id, "Aus rara", "Aus rara", 2, None) for id in "cd"],
    ],
    interpretation.interpret_taxonomy: [
        *[(id, "EXACT", 4, 4, "Aus communis", "SPECIES", "Animalia") for id in "ae"],
        ("b", "EXACT", 5, 5, "Aus communis minor", "SUBSPECIES", "Animalia"),
        *[(id, "EXACT", 6, 6, "Aus rara", "SPECIES", "Animalia") for id in "cd"],
    ],
    interpretation.interpreted_occurrences: [
        (
            "a",
            1,
            HUMAN_OBSERVATION,
            3,
            2001,
            5,
            DAY_OF_A,
            15.6,
            35.1,
            "AA",
            50.0,
            10.0,
            4,
        ),
        (
            "b",
            1,
            HUMAN_OBSERVATION,
            None,
            2003,
            None,
            None,
            15.7,
            35.2,
            "AA",
            5.0,
            None,
            5,
        ),
        ("c", 2, *NULL_VALUES[:5], 12.0, 41.0, "BB", None, None, 6),
        ("d", 2, *NULL_VALUES[:5], 12.0, 31.0, "AA", None, None, 6),
        ("e", 2, *NULL_VALUES[:5], 12.0, 43.0, "AA", None, None, 4),
    ],
    indexing.archive_to_index_core: [
        ("a", HUMAN_OBSERVATION, 3, DAY_OF_A, DAY_OF_A, 1, 11, 4),
        ("b", HUMAN_OBSERVATION, None, START_OF_B, date(2003, 12, 31), 1, 10, 1),
        ("c", *NULL_VALUES[:4], 1, 9, 1),
        ("d", None, None, START_OF_D, date(2002, 1, 2), 0, 5, 0),
        ("e", *NULL_VALUES[:4], 0, 5, 0),
    ],
    indexing.archive_to_index_enriched: [
        (
            "a",
            HUMAN_OBSERVATION,
            DAY_OF_A,
            15.6,
            35.1,
            "AA",
            10.0,
            "EXACT",
            4,
            "Aus communis",
            1,
        ),
        (
            "b",
            HUMAN_OBSERVATION,
            START_OF_B,
            15.7,
            35.2,
            "AA",
            None,
            "EXACT",
            5,
            "Aus communis minor",
            1,
        ),
        ("c", None, None, 12.0, 41.0, "BB", None, "EXACT", 6, "Aus rara", 1),
        ("d", None, START_OF_D, 12.0, 31.0, "AA", None, "EXACT", 6, "Aus rara", 0),
        ("e", None, None, 12.0, 43.0, "AA", None, "EXACT", 4, "Aus communis", 0),
    ],
    indexing.archive_to_index_measurements: [
        ("a", HUMAN_OBSERVATION, DAY_OF_A, "AA", 4, 1, 2, 1, 1000.0, date(2019, 1, 1)),
        ("b", HUMAN_OBSERVATION, START_OF_B, "AA", 5, 1, 0, 0, None, None),
        ("c", None, None, "BB", 6, 1, 0, 0, None, None),
        ("d", None, START_OF_D, "AA", 6, 0, 0, 0, None, None),
        ("e", None, None, "AA", 4, 0, 0, 0, None, None),
    ],
    indexing.apply_revisions_to_index: [
        ("a", None, 1, HUMAN_OBSERVATION, DAY_OF_A, 1, ""),
        (
            "b",
            None,
            1,
            HUMAN_OBSERVATION,
            START_OF_B,
            1,
            "MEDIA_URL_INVALID,SEX_INVALID",
        ),
        ("c", None, 2, None, None, 1, "DATE_INVALID,SEX_INVALID"),
        ("d", 3, 2, None, None, 0, ""),
        ("e", None, 2, None, None, 0, ""),
    ],
    indexing.reconcile_index: [
        ("d", "STALE", 3, "decimalLatitude,decimalLongitude,eventDate,scientificName")
    ],
    indexing.reindex_after_backbone_release: [
        (id, "EXACT", "EXACT", 6, 4, "Aidae", "Aidae") for id in "cd"
    ],
    streams.stream_revisions_to_index: [("d", 3, None, None, None, 3, "")],
    streams.stream_attach_extensions: [
        *[
            ("a", url, make_timestamp(9), 1, make_timestamp(9, minute))
            for url in (PHOTO, f" {PHOTO}")
            for minute in (0, 30)
        ],
        ("c", PHOTO, make_timestamp(9), 2, make_timestamp(9)),
        *[
            (
                "x",
                "http://m.example/q.jpg",
                make_timestamp(9),
                2,
                make_timestamp(9, minute),
            )
            for minute in (20, 40)
        ],
    ],
    quality.resolve_synonym_chains: [
        *[
            (key, "ACCEPTED", key, TAXON_NAMES[key], 0)
            for key in (*range(1, 8), *range(11, 16), 19)
        ],
        *[(key, "RESOLVED", 4, "Aus communis", key - 7) for key in (8, 9)],
        *[(key, "RESOLVED", 4, "Aus communis", key - 19) for key in range(20, 32)],
        (10, "DANGLING", None, None, None),
        *[(key, "CYCLE", None, None, None) for key in (16, 17, 18)],
    ],
    discovery.taxon_tree_counts: [
        (1, "Animalia", "KINGDOM", 0, "Animalia", 0, 5, 2),
        (2, "Aidae", "FAMILY", 1, "Animalia|Aidae", 0, 5, 2),
        (3, "Aus", "GENUS", 2, AUS_LINEAGE, 0, 5, 2),
        (4, TAXON_NAMES[4], "SPECIES", 3, f"{AUS_LINEAGE}|{TAXON_NAMES[4]}", 2, 3, 1),
        (
            5,
            TAXON_NAMES[5],
            "SUBSPECIES",
            4,
            f"{AUS_LINEAGE}|{TAXON_NAMES[4]}|{TAXON_NAMES[5]}",
            1,
            1,
            1,
        ),
        (6, TAXON_NAMES[6], "SPECIES", 3, f"{AUS_LINEAGE}|{TAXON_NAMES[6]}", 2, 2, 1),
    ],
    discovery.faceted_search: [
        ("basis_of_record", HUMAN_OBSERVATION, 1),
        ("country_code", "AA", 1),
        ("family", "Aidae", 1),
        ("year", "2001", 1),
        *[
            ("issue", code, 1)
            for code in ("COUNTRY_DERIVED", "MEASUREMENT_DATE_INVALID")
        ],
    ],
    # BM25: "marsh" occurs in one of five records, which has two tokens (the mean length is 0.4).
    discovery.keyword_search: [(1, "a", 1, math.log(4) * 2.2 / 5.8)],
    biodiversity.grid_diversity: [
        (15, 35, 2, 1, 0.0, 1.0, 1.0),
        *[(12, longitude, 1, 1, 0.0, 1.0, 0.5) for longitude in (31, 41)],
    ],
}

on_worked_tables = partial(only_on, "worked")


@on_worked_tables(*EXPECTED)
def test_matches_hand_computed_result(query, outcome):
    assert_leading_columns(outcome.rows, EXPECTED[query])


@on_worked_tables(biodiversity.density_map_tiles)
def test_map_cells_subdivide_at_higher_zoom(outcome):
    expected = [
        (0, 1, 0, 4, 2, 2001, 2003),
        (4, 18, 6, 1, 1, None, None),
        (4, 19, 6, 3, 2, 2001, 2003),
    ]
    assert_leading_columns(
        [row for row in outcome.rows if row["zoom"] in (0, 4)], expected
    )


@on_worked_tables(quality.term_completeness)
def test_completeness_counts_trimmed_values_of_deduplicated_records(outcome):
    expected = [
        (1, "locality", 2, 1, 0.5, 1, 10),
        (2, "locality", 3, 0, 0.0, 0, 0),
        (1, "scientific_name", 2, 2, 1.0, 2, 23),
        (2, "scientific_name", 3, 3, 1.0, 2, 12),
    ]
    by_column = group_rows(outcome.rows, "column_name")
    assert_leading_columns(
        by_column["locality"] + by_column["scientific_name"], expected
    )


@on_worked_tables(indexing.publish_protected_index)
def test_redacts_sensitive_terms_from_protected_records(outcome):
    terms = {row["id"]: row["core_term_names"] for row in outcome.rows}
    assert terms["a"] == RECORD_A_TERMS
    assert (
        terms["d"]
        == "datasetKey,decimalLatitude,decimalLongitude,eventDate,scientificName"
    )


@on_worked_tables(indexing.stored_facets_to_index)
def test_empty_facets_are_not_stored(outcome):
    assert {row["id"]: row["defaulted"] for row in outcome.rows} == {
        "a": "",
        "b": "",
        "c": "measurements",
        "d": "basic,measurements,multimedia",
        "e": "basic,measurements,multimedia,temporal",
    }


@on_worked_tables(indexing.assign_stable_keys)
def test_record_keys_are_stable_across_delete_and_reinsert(outcome):
    entries = sorted(
        map("{archive_key}{id} {status} {first_archive_key}".format_map, outcome.rows)
    )
    assert entries == [
        *(
            "1p NEW 1",
            "1q NEW 1",
            "2p KEPT 1",
            "4p KEPT 1",
            "4q RETURNED 1",
            "4r NEW 4",
        ),
        *("5p NEW 5", "7p RETURNED 5"),
    ]
    keys = sorted(group_rows(outcome.rows, "record_key", "first_archive_key", "id"))
    assert [key for key, _, _ in keys] == [1, 2, 3, 4]
    assert [first_archive_key for _, first_archive_key, _ in keys[:2]] == [1, 1]
