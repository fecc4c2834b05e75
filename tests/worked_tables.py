"""Two synthetic datasets, small enough to compute every query's expected result by hand.

Both reuse the taxonomy, boundaries and vocabularies of the edge-case tables: species 4 is Aus
communis with subspecies 5, species 6 is Aus rara, and countries AA and BB share a border at 40 E.
"""

from datetime import datetime
from pathlib import Path

from specimill.terms import CORE_COLUMNS, EXTENSION_COLUMNS, MEASUREMENT, MULTIMEDIA
from tests.made_archives import (
    INVALID_ARCHIVE_CASES,
    build_archive_files,
    build_delivery,
)
from tests.odd_tables import write_edge_case_tables, write_table


def make_timestamp(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def _build_record(id, dataset_key, harvested_at, **cells) -> dict:
    key_fields = {"id": id, "dataset_key": dataset_key}
    return (
        key_fields
        | dict.fromkeys(CORE_COLUMNS)
        | cells
        | {"harvested_at": harvested_at}
    )


def _build_observation(scientific_name, day, latitude, longitude) -> dict:
    coordinates = {"decimal_latitude": latitude, "decimal_longitude": longitude}
    return {"scientific_name": scientific_name, "event_date": day} | coordinates


def _build_extension_rows(row_type, rows) -> list[dict]:
    columns = ("coreid", *EXTENSION_COLUMNS[row_type])
    defaults = dict.fromkeys(columns) | {"harvested_at": make_timestamp(9)}
    return [defaults | dict(zip(columns, row)) for row in rows]


def write_worked_tables(folder: Path) -> Path:
    write_edge_case_tables(folder)
    fields_a = _build_observation("Aus communis", "2001-05-01", "15.6", "35.1") | {
        "basis_of_record": "HumanObservation",
        "individual_count": "3",
        "locality": " Elm  Marsh ",
        "coordinate_uncertainty_in_meters": "50",
        "minimum_elevation_in_meters": "-10",
        "maximum_elevation_in_meters": "30",
    }
    fields_b = _build_observation("Aus communis var. minor", "2003", "15.7", "35.2") | {
        "basis_of_record": "human observation",
        "sex": "both",
        "coordinate_uncertainty_in_meters": "5",
        "minimum_depth_in_meters": "7",
        "associated_media": "http://m.example/s.WAV?x=1 | nonsense",
    }
    fields_c = _build_observation("Aus rara", "2001-05-09/03", "12", "41") | {
        "sex": "Both!",
        "coordinate_uncertainty_in_meters": "0",
        "minimum_elevation_in_meters": "9",
        "maximum_elevation_in_meters": "1",
    }
    fields_d = _build_observation("Aus rara", "2001-12-30/2002-01-02", "12", "31")
    country_mismatch = _build_observation("Aus communis", None, "12", "43") | {
        "country_code": "AA"
    }
    occurrences = [
        _build_record("a", 1, make_timestamp(9), **fields_a),
        _build_record("a", 1, make_timestamp(9, 30), **fields_a),
        _build_record("b", 1, make_timestamp(10, 1), **fields_b),
        _build_record("c", 2, make_timestamp(9), **fields_c),
        _build_record("d", 2, make_timestamp(9, 10), **fields_d),
        _build_record("e", 2, make_timestamp(9, 20), **country_mismatch),
        _build_record("x", 2, make_timestamp(9, 20), locality="here"),
        _build_record("x", 2, make_timestamp(9, 40), locality="there"),
        _build_record(" ", 2, make_timestamp(9, 40)),
    ]
    media = [
        ("a", "http://m.example/p.jpg", None, "front", None, "CC0"),
        ("a", " http://m.example/p.jpg", "IMAGE/PNG"),
        ("c", "http://m.example/p.jpg", None, None, None, "CC0"),
        ("x", "http://m.example/q.jpg"),
    ]
    measurements = [
        ("a", "length", " 1e3", "mm", None, "2019/2020"),
        ("a", "mass", "1,5", "g", "scale", "soon"),
        ("b", "length", " "),
        ("nobody", "length", "1"),
        (None, "length", "1"),
    ]

    def build_revision(key: int, withdrawn: bool, **cells) -> dict:
        row = _build_record("d", 2, None, **cells)
        del row["harvested_at"]
        return {
            "revision_key": key,
            "revised_at": make_timestamp(key, day=30),
            "withdrawn": withdrawn,
        } | row

    def build_archive_row(
        key: int, dataset_key: int, day: int, ids: str, corrupt_fn=dict
    ) -> dict:
        files = corrupt_fn(
            build_archive_files([(id, {"sex": "m"}) for id in ids], {}, {})
        )
        metadata = {
            "archive_key": key,
            "dataset_key": dataset_key,
            "delivered_at": make_timestamp(0, day=day),
        }
        return metadata | build_delivery(files, as_zip=key % 2 == 0)

    tables = {
        "occurrences": occurrences,
        "multimedia": _build_extension_rows(MULTIMEDIA, media),
        "measurements": _build_extension_rows(MEASUREMENT, measurements),
        "occurrence_revisions": [
            build_revision(1, False, **fields_d),
            build_revision(2, True),
            build_revision(3, False, scientific_name="Aus"),
        ],
        "archives": [
            build_archive_row(1, 1, 1, "pq"),
            build_archive_row(2, 1, 10, "p"),
            build_archive_row(3, 1, 16, "z", INVALID_ARCHIVE_CASES["no descriptor"][0]),
            build_archive_row(4, 1, 17, "pqr"),
            build_archive_row(5, 2, 18, "p"),
            build_archive_row(6, 2, 19, ""),
            build_archive_row(7, 2, 20, "p"),
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return folder


def write_series_tables(folder: Path) -> Path:
    """Write just enough observations for the statistics that require a minimum sample size.

    All coordinates are at sea along 60 E. Aus communis occurs at every degree from 0 to 8 N, and
    once at 48 N. Aus rara shares the date and location of the first two observations. Its first
    observation is followed by three nearby points in a line, spaced 0.9, 0.9 and 1.1 km apart.
    """
    write_edge_case_tables(folder)
    event_dates = [
        *(
            "2001-01-10",
            "2001-01-12",
            "2001-01-16",
            "2002-02-01",
            "2003-02-02",
            "2004-02-03",
        ),
        *("2005-03-01", "2005-03-02", "2005-12-31"),
    ]
    observations = {
        f"s{n}": _build_observation("Aus communis", day, str(n), "60")
        for n, day in enumerate(event_dates)
    }
    observations["s0"] |= {"recorded_by": "Ann  Lee | ann lee|Bo", "sex": "f"}
    observations["s1"] |= {"recorded_by": "ANN LEE"}
    observations["s2"] |= {"recorded_by": "Ann Lee"}
    observations |= {
        "far": _build_observation("Aus communis", None, "48", "60"),
        "r0": _build_observation("Aus rara", event_dates[0], "0", "60"),
        "r1": _build_observation("Aus rara", event_dates[1], "1", "60"),
        "r2": _build_observation("Aus rara", event_dates[0], "0.008", "60"),
        "r3": _build_observation("Aus rara", event_dates[0], "0.016", "60"),
        "r4": _build_observation("Aus rara", event_dates[0], "0.026", "60"),
        "misspelt": {"scientific_name": "Ous rara"},
    }
    occurrences = [
        _build_record(id, 2 if id in ("r2", "r4") else 1, make_timestamp(9), **cells)
        for id, cells in observations.items()
    ]
    measurements = [
        *[("s0", "length", str(length), "mm") for length in range(10, 17)],
        ("s1", "Length", "100", "mm"),
        ("s1", "length", "1", "cm"),
    ]
    write_table(folder, "occurrences", occurrences)
    write_table(
        folder, "measurements", _build_extension_rows(MEASUREMENT, measurements)
    )
    return folder
