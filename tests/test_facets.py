"""Example-based tests for each facet's rules and for user-defined facets."""

from datetime import date

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from specimill.facets import basic
from specimill.facets.base import Facet, apply_facets
from specimill.facets.location import interpret_point
from specimill.facets.standard import TEMPORAL_FACET
from specimill.facets.taxon import interpret_taxonomy
from specimill.facets.temporal import interpret_temporal
from specimill.operators.documents import build_documents
from specimill.operators.verbatim import build_records_from_tables
from specimill.queries.inputs import QueryInputs
from specimill.terms import CONTENT_COLUMNS


@pytest.fixture
def lookups(spark, odd_dir):
    return QueryInputs(spark, str(odd_dir))


def records(spark, columns: str, rows):
    data = [
        dict(zip(columns.split(), row), id=f"{index:03}")
        for index, row in enumerate(rows)
    ]
    schema = pa.schema(dict.fromkeys(("id", *CONTENT_COLUMNS), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(data, schema))


def read(interpreted_df, facet: str, *fields: str) -> list[tuple]:
    rows = sorted(interpreted_df.select("id", facet).collect())
    return [
        (*(row[facet][field] for field in fields), *row[facet].issues) for row in rows
    ]


@pytest.mark.parametrize("inline_spellings", [basic.INLINE_SPELLINGS, 0])
def test_controlled_terms_with_short_and_long_vocabularies(
    spark, monkeypatch, inline_spellings
):
    monkeypatch.setattr(basic, "INLINE_SPELLINGS", inline_spellings)
    examples = {
        ("Preserved specimen.", "007"): ("PRESERVED_SPECIMEN", 7),
        ("spécimen", " "): (None, None, "BASIS_OF_RECORD_INVALID"),
        ("\t", "3.5"): (None, None, "INDIVIDUAL_COUNT_INVALID"),
    }
    df = records(spark, "basis_of_record individual_count", examples)
    result_df = basic.interpret_basic(df, basic.standard_vocabularies(spark))
    assert read(result_df, "basic", "basis_of_record", "individual_count") == list(
        examples.values()
    )


def test_interprets_event_dates(spark):
    examples = {
        ("2000-02",): (date(2000, 2, 29), "MONTH", 2000),
        ("1999-12-30/2000-01-02",): (date(2000, 1, 2), "RANGE", None),
        ("2001-03-04T23:30:00-05:00", "2002"): (
            date(2001, 3, 4),
            "DAY",
            2001,
            "DATE_MISMATCH",
        ),
        ("1999-02-30", "1999", "2"): (date(1999, 2, 28), "MONTH", 1999, "DATE_INVALID"),
        ("2001-05-09/03",): (None, None, None, "DATE_INVALID"),
        (None, "1500"): (date(1500, 12, 31), "YEAR", 1500, "DATE_UNLIKELY"),
        ("2031",): (date(2031, 12, 31), "YEAR", 2031, "DATE_UNLIKELY"),
    }
    df = records(spark, "event_date event_year event_month", examples)
    result_df = interpret_temporal(df, max_date=date(2030, 1, 1))
    assert read(result_df, "temporal", "date_end", "date_precision", "year") == list(
        examples.values()
    )


def test_interprets_coordinates(spark, lookups):
    examples = {
        ("-15", "35", "aa"): (15, 35, "AA", "LATITUDE_NEGATED"),
        ("120", "35", "BB"): (35, 120, "BB", "COORDINATE_SWAPPED"),
        ("15", "40", None): (15, 40, "BB", "COUNTRY_DERIVED"),
        ("20", "45", "BB"): (20, 45, "BB", "COUNTRY_MISMATCH"),
        ("15", "45", "ZZ"): (15, 45, None, "COUNTRY_INVALID"),
        ("0", "-0", None): (0, 0, None, "COORDINATE_ZERO"),
        ("95", "200", "AA"): (None, None, "AA", "COORDINATE_OUT_OF_RANGE"),
        ("15", None, None): (None, None, None, "COORDINATE_INVALID"),
    }
    df = records(spark, "decimal_latitude decimal_longitude country_code", examples)
    result_df = interpret_point(df, lookups.countries())
    assert read(result_df, "point", "latitude", "longitude", "country_code") == list(
        examples.values()
    )


def test_matches_scientific_names(spark, lookups):
    examples = {
        ("AUS vetus L., 1753",): ("EXACT", "Aus communis"),
        ("Aus communis var. minor",): ("EXACT", "Aus communis minor"),
        ("Aus sp.",): ("EXACT", "Aus"),
        ("Aus ignota",): ("HIGHER_RANK", "Aus", "TAXON_HIGHER_RANK"),
        ("Xus yus", None, "AIDAE"): ("HIGHER_RANK", "Aidae", "TAXON_HIGHER_RANK"),
        ("Bus gemina",): ("NONE", None, "TAXON_AMBIGUOUS"),
        ("Bus gemina", "plantae"): ("EXACT", "Bus gemina"),
        ("Aus rara", "Plantae"): ("NONE", None, "TAXON_NONE"),
        (" ",): ("NONE", None),
    }
    for name in ("Aus communis", "Aus perdita", "Élan vitalis"):
        for pos in range(name.index(" ") + 1, len(name)):
            for typo in (name[pos + 1 :], "ø" + name[pos + 1 :], "ø" + name[pos:]):
                examples[(name[:pos] + typo,)] = ("FUZZY", name, "TAXON_FUZZY")
    result_df = interpret_taxonomy(
        records(spark, "scientific_name kingdom family", examples), lookups.taxonomy()
    )
    assert read(result_df, "taxon", "match_type", "accepted_name") == list(
        examples.values()
    )


def test_pandas_udf_facet_is_serialized_after_builtin_facets(spark):
    @F.pandas_udf("words int")
    def word_count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"words": texts.str.split().str.len()})

    verbatim_df = build_records_from_tables(
        records(spark, "locality", [("Elm Marsh",)]), {}
    )
    document = build_documents(
        verbatim_df, [Facet("prose", word_count("locality")), TEMPORAL_FACET]
    ).first()
    assert document.doc == (
        '{"id":"000","temporal":{},"prose":{"words":2},'
        '"verbatim":{"core":{"locality":"Elm Marsh"},"extensions":{}},"issues":[]}'
    )


@pytest.mark.parametrize("name", ["Temporal", "id", "verbatim", "locality"])
def test_rejects_conflicting_facet_names(spark, name):
    with pytest.raises(ValueError, match="already in use"):
        apply_facets(records(spark, "", []), [TEMPORAL_FACET, Facet(name, F.struct())])
