"""Built-in facets and the three facet lists used by the standard jobs."""

from functools import partial

from pyspark.sql import DataFrame

from specimill.facets.base import Facet
from specimill.facets.basic import interpret_basic
from specimill.facets.location import interpret_location
from specimill.facets.measurements import interpret_measurements
from specimill.facets.multimedia import interpret_multimedia
from specimill.facets.taxon import interpret_taxonomy, survey_names
from specimill.facets.temporal import interpret_temporal
from specimill.lookups.countries import CountryLookup
from specimill.lookups.names import NameLookup
from specimill.runtime.threads import side_by_side
from specimill.terms import DATE_COLUMNS, NAME_COLUMNS, PLACE_COLUMNS, RECORD_COLUMNS

TEMPORAL_FACET = Facet("temporal", interpret_temporal, DATE_COLUMNS)
MULTIMEDIA_FACET = Facet("multimedia", interpret_multimedia, ["associated_media"])
MEASUREMENTS_FACET = Facet("measurements", interpret_measurements, [])


def basic_facet(vocabularies: DataFrame) -> Facet:
    return Facet(
        "basic", partial(interpret_basic, vocabularies=vocabularies), RECORD_COLUMNS
    )


def location_facet(countries: CountryLookup) -> Facet:
    return Facet(
        "location", partial(interpret_location, countries=countries), PLACE_COLUMNS
    )


def taxon_facet(taxonomy: NameLookup) -> Facet:
    interpret = partial(interpret_taxonomy, taxonomy=taxonomy)
    return Facet(
        "taxon",
        interpret,
        NAME_COLUMNS,
        survey=partial(survey_names, taxonomy=taxonomy),
    )


def core_facets(vocabularies: DataFrame) -> list[Facet]:
    """Return the facets that need no country or name lookup: basic, temporal and multimedia."""
    return [basic_facet(vocabularies), TEMPORAL_FACET, MULTIMEDIA_FACET]


def enriched_facets(
    vocabularies: DataFrame, boundaries: DataFrame, backbone: DataFrame
) -> list[Facet]:
    """Return the core facets plus location validation by country and taxonomy name matching."""
    with side_by_side(backbone.sparkSession) as submit:
        countries = submit(CountryLookup.of, boundaries)
        taxonomy = submit(NameLookup.of, backbone)
    # Put the taxon facet last so name matching runs while the other facets' plans are built.
    other_facets = [location_facet(countries.result()), *core_facets(vocabularies)]
    return [*other_facets, taxon_facet(taxonomy.result())]


def all_facets(
    vocabularies: DataFrame, boundaries: DataFrame, backbone: DataFrame
) -> list[Facet]:
    """Return the enriched facets plus typed measurements."""
    *other_facets, taxon = enriched_facets(vocabularies, boundaries, backbone)
    return [*other_facets, MEASUREMENTS_FACET, taxon]
