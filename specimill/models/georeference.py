"""Predict coordinates for locality descriptions from already georeferenced records.

Each description is tokenized into unigrams, bigrams and the full text. A gazetteer stores each
token's centroid and spatial variance per country, and the lowest-variance token gives the
prediction. This favours place names over generic words like "lake". The empty token provides a
country-level fallback.
"""

from pyspark.sql import DataFrame

from specimill.functions import geometry
from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.functions.text import LETTERS_AND_DIGITS, is_filled
from specimill.runtime.workspace import materialize

# Uncertainty assumed for a token observed at only one location.
_PRIOR_KM = 50

_LOCALITY_KEY_COLUMNS = ["country_code", "words"]


def learn_gazetteer(records: DataFrame) -> DataFrame:
    """Build ``(country_code, clue, point, doubt)`` from records with a locality and coordinates.

    ``clue`` is the token, ``point`` its centroid and ``doubt`` its regularized spatial variance.
    """
    locations = (
        _with_normalized_locality(records)
        .select(*_LOCALITY_KEY_COLUMNS, "latitude", "longitude")
        .distinct()
    )
    locations = with_columns(
        locations, point=geometry.to_cartesian("latitude", "longitude")
    )
    variance = " + ".join(f"var_pop(point.{axis})" for axis in geometry.AXES)
    centroid = struct_of(**{axis: f"avg(point.{axis})" for axis in geometry.AXES})
    by_token = _with_locality_tokens(locations).groupBy("country_code", "clue")
    return materialize(
        by_token.agg(
            *aliased_columns(
                point=centroid, doubt=f"{variance} + {_PRIOR_KM**2} / count(*)"
            )
        )
    )


def suggest_coordinates(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``predicted_latitude`` and ``predicted_longitude`` to records from known countries."""
    records = _with_normalized_locality(records)
    candidates = _with_locality_tokens(
        records.select(*_LOCALITY_KEY_COLUMNS).distinct()
    ).join(gazetteer, ["country_code", "clue"])
    best_point = (
        "min_by(point, struct(clue = '', round(doubt, 3), -length(clue), clue))"
    )
    predictions = materialize(
        candidates.groupBy(*_LOCALITY_KEY_COLUMNS).agg(
            *aliased_columns(point=best_point)
        )
    )
    return with_columns(
        records.join(predictions, _LOCALITY_KEY_COLUMNS),
        predicted_latitude=geometry.latitude_of("point"),
        predicted_longitude=geometry.longitude_of("point"),
    ).drop("words", "point")


def georeference(occurrences: DataFrame, held_out: str = "false") -> DataFrame:
    """Predict coordinates for records without them and for mappable records matching ``held_out``.

    ``occurrences`` must include ``locality``. Only declared countries are used, because a country
    derived from the coordinates would cause target leakage.
    """
    records = occurrences.filter(
        f"""{is_filled("locality")} AND country_code IS NOT NULL
        AND NOT array_contains(issues, 'COUNTRY_DERIVED')"""
    )
    records = with_columns(
        records, held_out=f"mappable AND coalesce({held_out}, false)"
    )
    gazetteer = learn_gazetteer(records.filter("mappable AND NOT held_out"))
    return suggest_coordinates(
        records.filter("held_out OR latitude IS NULL"), gazetteer
    ).select("id", "held_out", "predicted_latitude", "predicted_longitude")


def _with_normalized_locality(records: DataFrame) -> DataFrame:
    return with_columns(
        records,
        words=f"trim(regexp_replace(lower(locality), r'[^{LETTERS_AND_DIGITS}]+', ' '))",
    )


def _with_locality_tokens(rows: DataFrame) -> DataFrame:
    bigrams = "transform(each, (word, i) -> concat_ws(' ', word, get(each, i + 1)))"
    tokens = f"explode(array_distinct(concat(array('', words), each, {bigrams})))"
    return with_columns(with_columns(rows, each="split(words, ' ')"), clue=tokens)
