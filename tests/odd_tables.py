"""Small test tables of edge-case values. All data, including the malformed text, is synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from specimill.terms import (
    CORE_COLUMNS,
    EXTENSION_COLUMNS,
    MEASUREMENT,
    MULTIMEDIA,
    term_of,
)
from tests.made_archives import (
    DIALECTS,
    INVALID_ARCHIVE_CASES,
    build_archive_files,
    build_delivery,
)

VALUES_BY_COLUMN = {
    "basis_of_record": [
        "HumanObservation",
        " human_observation\t",
        "specimen",
        "Spécimen",
        "?",
        "x",
    ],
    "sex": ["M", " female ", "f.", "both", "\xa0"],
    "life_stage": ["ad", "Adult", "ADULT?", "imago", "Imago", "Ⅷ"],
    "establishment_means": ["native", "wild", "--"],
    "type_status": ["holotype", "m"],
    "individual_count": [
        "007",
        " 3\n",
        "3.5",
        "-2",
        "+2",
        "2147483647",
        "2147483648",
        "٣",
        "1 ",
    ],
    "event_date": [
        *[
            "2020-02-29",
            "2020-2-29T23:30:00-05:00",
            " 2019-7-1\t",
            "2019-06-30 9",
            "2000-02",
            "1999",
        ],
        *[
            "2019-02-29",
            "0000",
            "0001",
            "1582-10-10",
            "9999-12",
            "99999",
            "2020-13",
            "2020-00-01",
        ],
        *[
            "1999-12-30/2000-01-02",
            "2001-05-09/03",
            "2001-05-09/9",
            "2001-05/07",
            "2001/2001-03",
        ],
        *[
            "2020-03-01T10:00Z/2020-03-02",
            "2020-03-01T1\n/05",
            "2020-03T10",
            "2020-03-01Tx",
            "2020/",
        ],
        *[
            "3/4/2020",
            "2020/2021/2022",
            "spring",
            "２０２０",
            "2001-04-09/31",
            "2020-03-01\u0085",
        ],
    ],
    "event_year": ["2020", "2019", " 1999", "02020", "1500", "20", "2020-03", "x"],
    "event_month": ["2", "02", "7", "13", "002", "3/4"],
    "event_day": ["29", "1", "31", "0", "1 10"],
    "decimal_latitude": [
        "15",
        "-15",
        "10",
        "20",
        "0",
        "-0.0",
        "95",
        "120",
        " 1.5e1 ",
        "15,5",
        "NaN",
        "-90",
    ],
    "decimal_longitude": [
        "35",
        "-35",
        "30",
        "40",
        "45",
        "15",
        "0",
        "180",
        "-180",
        "200",
        "35f",
        "1e999",
    ],
    "country_code": ["AA", "aa ", "BB", "NA", "CC", "DD", "ZZ"],
    "country": ["Alpha", "ÅLAND", "beta", "nowhere"],
    "locality": [
        "Elm Marsh",
        " near  the MARSH-nest ",
        "marshes",
        "трап trap",
        'the "Trap"',
    ],
    "coordinate_uncertainty_in_meters": ["10", ".5", "0", "-1", "100 m", "5e3"],
    "minimum_elevation_in_meters": ["-5", "100", "1.", "high"],
    "maximum_elevation_in_meters": ["50", "100", "1e999"],
    "minimum_depth_in_meters": ["0", "7"],
    "maximum_depth_in_meters": ["3", "deep"],
    "scientific_name": [
        *[
            "Aus communis",
            "AUS  communis L., 1753",
            "aus\tcommunis",
            "Aus comunis",
            "Aus xcommunis",
        ],
        *[
            "Aus communiss",
            "Aus cömmunis",
            "Aus communis var. minor f. x",
            "Aus communisminor",
            "Aus",
        ],
        *[
            "Aus subsp. f. communis",
            "Aus communis subsp.",
            "Aus sp.",
            "Aus cf. rara",
            "Aus rar",
        ],
        *[
            "Aus rarb",
            "Aus vetus",
            "Aus vetustior",
            "Aus perdita",
            "Bus gemina",
            "Bus orbis",
            "Bus",
        ],
        *[
            "Aux communis",
            "Aus ocmmunis",
            "Élan vitalis",
            "×Aus rara",
            "indet.",
            "Aus\xa0rara",
        ],
    ],
    "kingdom": ["Animalia", " animalia", "Plantae", "Fungi"],
    "family": ["Aidae", "aidae ", "Bidae", "Unknownidae"],
    "genus": ["Aus", " bus"],
    "specific_epithet": ["rara", "Gemina"],
    "associated_media": [
        "http://m.example/a.jpg | |http://m.example/z.WAV",
        "none",
        "||",
    ],
    "recorded_by": ["Ann Ek", "ann  ek|ANN EK| Bo", "Bo |\t| Çy"],
    "catalog_number": ["1", "NULL", "\\N"],
    "occurrence_remarks": [
        'a "nest",\tnest\r\nand\rmore\n',
        "back\\slash\\",
        "\ufeffmark",
        '"',
        "🦉 " * 900,
    ],
    "media_identifier": [
        *[
            "http://m.example/a.jpg",
            " http://m.example/a.jpg",
            "HTTPS://me@M.example:8/b.PNG?x=c.gif",
        ],
        *[
            "ftp://m.example/c.mp4#t",
            "https://m.jpg",
            "https://m.example/d?f=a.png",
            "http://[::1]:80/e.tif",
        ],
        *[
            "https:///1.jpg",
            "http://:80/x",
            "http://me@/x",
            "http://m.example/a b",
            "file:///f.jpg",
        ],
    ],
    "media_format": ["IMAGE/JPEG", " audio/ogg", "text/plain"],
    "title": ["front", " side", "a|b"],
    "creator": ["Ann"],
    "license": ["CC0", "cc0"],
    "measurement_type": ["length", "length", "Length ", "mass"],
    "measurement_value": [
        "10",
        "11",
        "12.5",
        "13",
        " 1e3",
        "-9999",
        "12f",
        "NaN",
        "1,5",
        "good",
    ],
    "measurement_unit": ["mm", "mm", "g", "MM"],
    "measurement_method": ["ruler"],
    "measurement_determined_date": ["2020-03-01", "2019/2020", "soon"],
}

# Columns: taxon key, parent key, accepted key, canonical name, rank, kingdom.
TAXA = [
    (1, None, 1, "Animalia", "KINGDOM", "Animalia"),
    (2, 1, 2, "Aidae", "FAMILY", "Animalia"),
    (3, 2, 3, "Aus", "GENUS", "Animalia"),
    (4, 3, 4, "Aus communis", "SPECIES", "Animalia"),
    (5, 4, 5, "Aus communis minor", "SUBSPECIES", "Animalia"),
    (6, 3, 6, "Aus rara", "SPECIES", "Animalia"),
    (7, 3, 7, "Aus rare", "SPECIES", "Animalia"),
    (8, 3, 4, "Aus vetus", "SPECIES", "Animalia"),
    (9, 3, 8, "Aus vetustior", "SPECIES", "Animalia"),
    (10, 777, 999, "Aus perdita", "SPECIES", None),
    (11, 12, 11, "Bidae", "FAMILY", "Plantae"),
    (12, 11, 12, "Bus", "GENUS", "Plantae"),
    (13, 13, 13, "Bus", "GENUS", "Animalia"),
    (14, 12, 14, "Bus gemina", "SPECIES", "Plantae"),
    (15, 13, 15, "Bus gemina", "SPECIES", "Animalia"),
    (16, 12, 17, "Bus orbis", "SPECIES", "Plantae"),
    (17, 12, 16, "Bus circulus", "SPECIES", "Plantae"),
    (18, 12, 16, "Bus viator", "SPECIES", "Plantae"),
    (19, 888, 19, "Élan vitalis", "SUBSPECIES", "Fungi"),
    (20, 3, 4, "Aus vetus", "SPECIES", "Animalia"),
    *(
        (key, key - 1, key - 1, f"Cus {'i' * key}", "SPECIES", "Fungi")
        for key in range(21, 32)
    ),
]

VOCABULARIES = [
    ("basisOfRecord", "human observation", "HUMAN_OBSERVATION"),
    ("basisOfRecord", "specimen", "PRESERVED_SPECIMEN"),
    ("basisOfRecord", "Speci-men", "FOSSIL_SPECIMEN"),
    ("sex", "m", "MALE"),
    ("sex", "f", "FEMALE"),
    ("sex", "female", "FEMALE"),
    ("lifeStage", "adult", "ADULT"),
    ("establishmentMeans", "-", "UNKNOWN"),
]

DOCUMENTS = [
    *[
        '{"id": 7}',
        '{"id": "7", "n": 1.0}',
        '{"id": "07", "n": 1}',
        '{"id": -0}',
        '{"id": " 7"}',
    ],
    *[
        '{"a": {"id": "inner"}, "id": "outer"}',
        '{"id": "first", "id": "last", "n": 1, "n": "1"}',
    ],
    *[
        '{"\\u0069d": "\\u00e9\\n\\"", "a": [[], [1, {"b": null}], true, 2e1]}',
        '\r\n{"id":\n"é"} ',
    ],
    *[
        '{"id": 123456789012345678901234567890, "a.b": {}, "": {"": 1}}',
        '{"id": "x", "a": {"b": 2}}',
    ],
    *[
        '{"id": 7.0}',
        '{"id": true}',
        '{"id": null}',
        '{"id": " "}',
        '{"ID": 1}',
        '{"id": ["7"]}',
        "{}",
    ],
    *[
        None,
        "",
        "[]",
        "7",
        '{"id": "cut',
        '{"id": 1} x',
        "{'id': 1}",
        '{"id": 1,}',
        '{"id": 07}',
    ],
    *[
        '{"id": 1, "n": NaN}',
        '{"id": "raw\nbreak"}',
        '{"id": 1}{"id": 2}',
        '\ufeff{"id": 1}',
    ],
    json.dumps({"id": "large", "text": "ü" * 7000}, ensure_ascii=False),
]

_START_TIME = datetime(2025, 3, 14, 22)
_TEXT = pa.string()
_KEY = pa.int64()
_TIME = pa.timestamp("us")
_COLUMN_TYPES = {
    "withdrawn": pa.bool_(),
    "zip_bytes": pa.binary(),
    "folder_files": pa.list_(
        pa.struct({"file_name": _TEXT, "file_bytes": pa.binary()})
    ),
    "rings": pa.list_(pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))),
}


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    def infer_type(column: str) -> pa.DataType:
        return _COLUMN_TYPES.get(
            column, {"key": _KEY, "at": _TIME}.get(column.rpartition("_")[2], _TEXT)
        )

    schema = pa.schema({column: infer_type(column) for column in rows[0]})
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    rng = Random(seed)
    occurrences = _generate_occurrences(rng)
    ids = [row["id"] for row in occurrences] + ["orphan", "new"] * 20
    edits = [
        (6, 3, 4, "Aus rara", "SPECIES", "Animalia"),
        (40, 3, 40, "Aus comunis", "SPECIES", None),
    ]
    tables = {
        "occurrences": occurrences,
        "multimedia": _generate_extension_rows(rng, MULTIMEDIA, ids),
        "measurements": _generate_extension_rows(rng, MEASUREMENT, ids),
        "occurrence_revisions": _generate_revisions(rng, occurrences),
        "archives": _generate_archives(rng),
        "index_feed": [
            {"feed_key": key, "sent_at": _generate_timestamp(rng), "doc": doc}
            for key, doc in enumerate(DOCUMENTS * 3 + DOCUMENTS[:1] * 50)
        ],
        "backbone": [_build_taxon(*taxon) for taxon in TAXA],
        "backbone_edits": [
            _build_taxon(*taxon) | {"withdrawn": False} for taxon in edits
        ]
        + [_build_taxon(*TAXA[14]) | {"withdrawn": True}],
        "boundaries": _build_boundaries(),
        "vocabularies": [
            dict(zip(("term", "spelling", "concept"), row)) for row in VOCABULARIES
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return data_dir


def _generate_timestamp(rng: Random) -> datetime:
    """Return a random timestamp in 30-minute steps, occasionally offset by one microsecond.

    This produces ties and gaps of exactly, or just over, 30 or 60 minutes.
    """
    return _START_TIME + timedelta(
        minutes=30 * rng.randrange(12), microseconds=rng.randrange(8) // 7
    )


def _generate_column_values(rng: Random, columns, blank_rate: float = 0.35) -> dict:
    return {
        column: rng.choice(
            [None, None, "", " "]
            if rng.random() < blank_rate
            else VALUES_BY_COLUMN[column]
        )
        for column in columns
    }


def _generate_occurrences(rng: Random) -> list[dict]:
    def build_row(id: str | None, **overrides: str) -> dict:
        keys = {"id": id, "dataset_key": rng.choice([1, 1, 2, 5, rng.randrange(60)])}
        return (
            keys
            | _generate_column_values(rng, CORE_COLUMNS)
            | overrides
            | {"harvested_at": _generate_timestamp(rng)}
        )

    def build_observation(
        id: str, name: str, event_date: str, latitude: float, longitude: float
    ) -> dict:
        coordinate_fields = {
            "decimal_latitude": f"{latitude:.5f}",
            "decimal_longitude": f"{longitude:.5f}",
        }
        null_fields = dict.fromkeys(("country", "country_code", "kingdom"))
        return build_row(
            id,
            scientific_name=name,
            event_date=event_date,
            **coordinate_fields,
            **null_fields,
        )

    names = ["Aus communis", "Aus rara", "Aus rare", "Aus perdita", "Élan vitalis"]
    rows = [build_row(str(n)) for n in range(600)]
    rows += [
        build_row(id)
        for id in [
            None,
            "",
            "\t",
            "01",
            "1 ",
            "A",
            "a",
            "é",
            "𝟙",
            "～",
            '"q"',
            "\ufeff",
            "3",
        ]
    ]
    rows += [build_row("unknown") for _ in range(40)]
    for n in range(120):
        coordinates = (15 + rng.random() / 50, 44 + rng.random() / 50)
        rows.append(
            build_observation(f"crowd{n}", names[0], "2001-01-01", *coordinates)
        )
    for n in range(200):
        visit_rng = Random(rng.randrange(40))
        event_date = f"{visit_rng.randrange(1995, 2003)}-{visit_rng.choice([6, 7])}-{visit_rng.randrange(1, 9)}"
        coordinates = (
            visit_rng.randrange(-3, 3) / 2,
            visit_rng.choice([179.999, -179.999, 180, 179.4, -179.2]),
        )
        rows.append(
            build_observation(f"trip{n}", rng.choice(names), event_date, *coordinates)
        )
    rows += [
        build_observation(f"line{n}", names[1], "2002-02-02", 30 + n / 2, 100 - n / 2)
        for n in range(60)
    ]
    rows += [
        build_observation(f"far{n}", names[n % 3], "2002", -80 + n // 3 * 25, n * 9)
        for n in range(9)
    ]
    rows += [
        row | {"harvested_at": _generate_timestamp(rng)}
        for row in rows[:30] + rows[:1] * 40
    ]
    rows.append(
        {column: "" if value is None else value for column, value in rows[5].items()}
    )
    rng.shuffle(rows)
    return rows


def _generate_extension_rows(rng: Random, row_type: str, ids: list) -> list[dict]:
    core_ids = rng.choices(ids, k=900) + ["crowd0", "unknown"] * 80 + [None, " "]
    rows = [
        {"coreid": id}
        | _generate_column_values(rng, EXTENSION_COLUMNS[row_type], 0.2)
        | {"harvested_at": _generate_timestamp(rng)}
        for id in core_ids
    ]
    return rows + rows[:40]


def _generate_revisions(rng: Random, occurrences: list[dict]) -> list[dict]:
    rows_by_id = {row["id"]: row for row in occurrences}
    rows = []
    for key, id in enumerate(
        rng.choices(list(rows_by_id)[:80], k=150) + ["7", "new", None, "3"] * 40
    ):
        source = rows_by_id.get(
            id if rng.random() < 0.5 else rng.choice(["8", "9"]), rows_by_id["8"]
        )
        time_offset = timedelta(days=rng.choice([-1, 1, 1]))
        metadata = {
            "revision_key": key,
            "revised_at": _generate_timestamp(rng) + time_offset,
            "withdrawn": rng.random() < 0.2,
        }
        rows.append(
            metadata
            | {"id": id}
            | {c: source[c] for c in ("dataset_key", *CORE_COLUMNS)}
        )
    return rows + rows[::7]


def _generate_archives(rng: Random) -> list[dict]:
    def generate_member_rows(columns, ids, row_count: int) -> list[tuple]:
        sampled_columns = rng.sample(
            columns, k=len(columns) - rng.randrange(len(columns) // 3 + 1)
        )
        return [
            (
                rng.choice(ids),
                {
                    term_of(c): value
                    for c, value in _generate_column_values(
                        rng, sampled_columns
                    ).items()
                },
            )
            for _ in range(row_count)
        ]

    ids = [*"abcdefghijklmnopqrstuvwxyz", "", " ", "a "]
    contents, core = [], []
    for n, dialect in enumerate(DIALECTS * 2):
        core = generate_member_rows(CORE_COLUMNS, ids, 14) if n % 3 else core[:9]
        extensions = {
            name: generate_member_rows(columns, ids, 20)
            for name, columns in EXTENSION_COLUMNS.items()
        }
        extensions["Identification"] = [
            ("a", {"identifiedBy": "Ann"}),
            ("lost", {"identifiedBy": "Bo"}),
        ] * 15
        contents.append(build_archive_files(core + core[:2], extensions, dialect))
    contents += [corrupt(contents[1]) for corrupt, _ in INVALID_ARCHIVE_CASES.values()]
    return [
        {
            "archive_key": key,
            "dataset_key": key % 9 if key < 25 else key,
            "delivered_at": _generate_timestamp(rng),
        }
        | build_delivery(files, as_zip=rng.random() < 0.5)
        for key, files in enumerate(contents)
    ]


def _build_taxon(taxon_key, parent_key, accepted_key, name, rank, kingdom) -> dict:
    keys = {
        "taxon_key": taxon_key,
        "parent_key": parent_key,
        "accepted_key": accepted_key,
    }
    classification = {
        "phylum": None,
        "class_name": "C",
        "order_name": "O",
        "family": f"{name[0]}idae",
    }
    return keys | {
        "canonical_name": name,
        "taxon_rank": rank,
        "kingdom": kingdom,
        **classification,
        "genus": name[:3],
    }


def _build_boundaries() -> list[dict]:
    def build_bbox_ring(west, south, east, north):
        return [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]

    star_ring = [
        (radius * math.cos(step / 16), radius * math.sin(step / 16))
        for step, radius in enumerate([37.3, 8.1] * 50)
    ]
    polygons = [
        (
            "AA",
            "Alpha",
            [build_bbox_ring(30, 10, 40, 20), build_bbox_ring(34, 14, 36, 14.5)],
        ),
        ("AA", "Åland", [build_bbox_ring(179, -2, 180, 2)]),
        (
            "BB",
            "Beta",
            [build_bbox_ring(40, 10, 50, 20), build_bbox_ring(44.5, 14, 46, 16)],
        ),
        (
            "BB",
            "Beta",
            [[(110, 30), None, (130, 30), (None, 1), (130, 50), (110, 50)], None, []],
        ),
        ("NA", "Alpha", [build_bbox_ring(-180, -90, -170, 0)]),
        ("CC", "Star", [star_ring]),
        ("DD", "Void", []),
    ]
    return [
        {
            "polygon_key": key,
            "country_code": code,
            "country_name": name,
            "rings": [
                ring and [p and {"lon": p[0], "lat": p[1]} for p in ring]
                for ring in rings
            ],
        }
        for key, (code, name, rings) in enumerate(polygons)
    ]
