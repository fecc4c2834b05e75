"""The ``location`` facet: coordinates validated against the declared country, and place details."""

from functools import partial

from pyspark.sql import DataFrame

from specimill.functions.geometry import is_valid_coordinate
from specimill.functions.issues import issue_codes
from specimill.functions.sql import (
    pushdown_barrier,
    with_columns,
    midpoint,
    with_output_columns,
    struct_of,
)
from specimill.functions.text import is_filled, number, trimmed
from specimill.lookups.countries import CountryLookup, find_containing_countries
from specimill.runtime.sizing import with_lookup_column
from specimill.terms import PLACE_COLUMNS

POINT_FIELDS = ("latitude", "longitude", "country_code", "country_name")
DETAIL_FIELDS = ("locality", "uncertainty_m", "elevation_m", "depth_m")

# Repairs in priority order, as (grid cell column, latitude, longitude, issue codes).
# Subtract from zero instead of negating to avoid producing -0.0.
_COORDINATE_REPAIRS = (
    ("_cell", "(0 - _y)", "_x", "'LATITUDE_NEGATED'"),
    ("_cell", "_y", "(0 - _x)", "'LONGITUDE_NEGATED'"),
    ("_cell", "(0 - _y)", "(0 - _x)", "'LATITUDE_NEGATED', 'LONGITUDE_NEGATED'"),
    ("_swapped_cell", "_x", "_y", "'COORDINATE_SWAPPED'"),
)


def interpret_location(records: DataFrame, countries: CountryLookup) -> DataFrame:
    """Add ``location``, combining the fields and issues of the point and the place details."""
    rows = interpret_place_details(interpret_point(records, countries))
    facet = struct_of(
        **{field: f"point.{field}" for field in POINT_FIELDS},
        **{field: f"place_details.{field}" for field in DETAIL_FIELDS},
        issues="sort_array(concat(point.issues, place_details.issues))",
    )
    return with_output_columns(records, rows, location=facet)


def interpret_point(records: DataFrame, countries: CountryLookup) -> DataFrame:
    """Add ``point``: the record's coordinates and country.

    Missing signs and swapped axes are common, so a point outside its declared country is replaced
    by the first repair that falls inside it. If none does, the point is kept and flagged
    ``COUNTRY_MISMATCH``. If no known country is declared, it is derived from the coordinates.
    """
    lookup_key = struct_of(
        latitude="decimal_latitude",
        longitude="decimal_longitude",
        code=trimmed("country_code"),
        name=trimmed("country"),
    )
    resolve_point = partial(_validate_and_repair_point, countries=countries)
    return with_lookup_column(
        records, lookup_key, resolve_point, "point", countries.broadcastable
    )


def reverse_geocode(records: DataFrame, countries: CountryLookup) -> DataFrame:
    """Keep records with a valid point, adding ``latitude``, ``longitude`` and ``containing`` codes.

    Coordinates are not repaired and the declared country is ignored.
    """
    rows = with_columns(
        records,
        latitude=number("decimal_latitude"),
        longitude=number("decimal_longitude"),
    )
    rows = with_columns(rows, _point=pushdown_barrier("struct(latitude, longitude)"))
    rows = with_output_columns(
        records, rows, latitude="_point.latitude", longitude="_point.longitude"
    )
    return with_containing_countries(
        rows.filter(is_valid_coordinate("latitude", "longitude")), countries
    )


def with_containing_countries(points: DataFrame, countries: CountryLookup) -> DataFrame:
    """Add ``containing``: the codes of the countries that contain ``(latitude, longitude)``."""

    def lookup_countries(rows: DataFrame) -> DataFrame:
        point = ("_question.latitude", "_question.longitude")
        codes = f"coalesce(array_distinct({find_containing_countries('_cell', *point)}), array())"
        return with_columns(countries.with_cell(rows, "_cell", *point), _answer=codes)

    lookup_key = "struct(latitude, longitude)"
    return with_lookup_column(
        points, lookup_key, lookup_countries, "containing", countries.broadcastable
    )


def interpret_place_details(records: DataFrame) -> DataFrame:
    """Add ``place_details``: locality, coordinate uncertainty, elevation and depth in metres."""
    rows = with_columns(
        records,
        **{
            f"_{column}": number(column)
            for column in PLACE_COLUMNS
            if "meters" in column
        },
    )
    uncertainty = "nullif(greatest(_coordinate_uncertainty_in_meters, 0D), 0D)"
    has_uncertainty = is_filled("coordinate_uncertainty_in_meters")
    (elevation, elevation_invalid), (depth, depth_invalid) = map(
        _range_midpoint, ("elevation", "depth")
    )
    details = struct_of(
        locality=trimmed("locality"),
        uncertainty_m=uncertainty,
        elevation_m=elevation,
        depth_m=depth,
        issues=issue_codes(
            UNCERTAINTY_INVALID=f"{uncertainty} IS NULL AND {has_uncertainty}",
            ELEVATION_INVALID=elevation_invalid,
            DEPTH_INVALID=depth_invalid,
        ),
    )
    return with_output_columns(records, rows, place_details=details)


def _range_midpoint(quantity: str) -> tuple[str, str]:
    """Return SQL for a range's midpoint (or only bound) and for whether the range is invalid."""
    min_col = f"minimum_{quantity}_in_meters"
    max_col = f"maximum_{quantity}_in_meters"
    is_invalid = f"""(_{min_col} IS NULL AND {is_filled(min_col)})
        OR (_{max_col} IS NULL AND {is_filled(max_col)}) OR _{min_col} > _{max_col}"""
    return (
        f"if({is_invalid}, NULL, coalesce({midpoint(f'_{min_col}', f'_{max_col}')}, _{min_col}, _{max_col}))",
        is_invalid,
    )


def _validate_and_repair_point(rows: DataFrame, countries: CountryLookup) -> DataFrame:
    is_numeric = "(_y IS NOT NULL AND _x IS NOT NULL)"
    is_zero = "(_y = 0 AND _x = 0)"
    in_range = is_valid_coordinate("_y", "_x")

    rows = with_columns(
        rows, _y=number("_question.latitude"), _x=number("_question.longitude")
    )
    rows = countries.with_declared(
        rows, "_declared", "_question.code", "_question.name"
    )
    rows = countries.with_cell(rows, "_cell", "_y", "_x")
    rows = with_columns(rows, _found=find_containing_countries("_cell", "_y", "_x"))
    rows = with_columns(
        rows,
        _astray=f"""{is_numeric} AND NOT {is_zero} AND _declared IS NOT NULL
            AND NOT coalesce(array_contains(_found, _declared), false)""",
        _country=f"coalesce(_declared, if({is_zero}, NULL, array_min(_found)))",
    )
    rows = countries.with_name(rows, "_country_name", "_country")
    rows = countries.with_cell(rows, "_swapped_cell", "if(_astray, _x, NULL)", "_y")

    def build_point_struct(latitude: str, longitude: str, issues: str) -> str:
        return struct_of(
            latitude=latitude,
            longitude=longitude,
            country_code="_country",
            country_name="_country_name",
            issues=issues,
        )

    repair_clauses = " ".join(
        f"""WHEN _astray AND array_contains({find_containing_countries(cell, y, x)}, _declared)
            THEN {build_point_struct(y, x, f"array({codes})")}"""
        for cell, y, x, codes in _COORDINATE_REPAIRS
    )
    issues = issue_codes(
        COUNTRY_INVALID="""_declared IS NULL
            AND coalesce(_question.code, _question.name) IS NOT NULL""",
        COORDINATE_INVALID=f"""NOT {is_numeric}
            AND ({is_filled("_question.latitude")} OR {is_filled("_question.longitude")})""",
        COORDINATE_ZERO=is_zero,
        COORDINATE_OUT_OF_RANGE=f"{is_numeric} AND NOT {in_range}",
        COUNTRY_MISMATCH=f"_astray AND {in_range}",
        COUNTRY_DERIVED="_declared IS NULL AND _country IS NOT NULL",
    )
    original_point = build_point_struct(
        f"if({in_range}, _y, NULL)", f"if({in_range}, _x, NULL)", issues
    )
    return with_columns(
        rows, _answer=f"CASE {repair_clauses} ELSE {original_point} END"
    )
