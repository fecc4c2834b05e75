"""The extension point for all jobs: a list of facets to compute for each record."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from specimill.runtime.threads import side_by_side
from specimill.terms import CORE_COLUMNS, term_of

BUILT_IN_FACETS = (
    "basic",
    "temporal",
    "location",
    "taxon",
    "multimedia",
    "measurements",
)


@dataclass(frozen=True, eq=False)
class Facet:
    """A named struct column, with an ``issues`` array if it reports data quality issues.

    ``reading`` is either a column expression or, for a facet that needs joins, a DataFrame
    transform that adds the column without dropping or duplicating records. ``cells`` lists the
    core columns it reads. A facet that does expensive work once per distinct value also defines
    ``survey``, a precomputation step that scans core rows and returns the transform for them.
    """

    name: str
    reading: Column | Callable[[DataFrame], DataFrame]
    cells: Sequence[str] = CORE_COLUMNS
    survey: Callable[[DataFrame], Callable[[DataFrame], DataFrame]] | None = None

    def add_to(self, records: DataFrame) -> DataFrame:
        """Add the facet column, temporarily extracting any missing input columns from ``terms``.

        Carrying thirty columns through every facet would cost more than interpreting them.
        """
        missing_columns = set(self.cells) - set(records.columns)
        df = self._with_cells(records)
        if isinstance(self.reading, Column):
            return df.withColumn(self.name, self.reading).drop(*missing_columns)
        return self.reading(df).drop(*missing_columns)

    def after_survey(self, source: DataFrame) -> "Facet":
        """Return a facet precomputed for records selected from the core rows in ``source``."""
        return Facet(self.name, self.survey(self._with_cells(source)), self.cells)

    def _with_cells(self, df: DataFrame) -> DataFrame:
        missing_columns = [column for column in self.cells if column not in df.columns]
        if not missing_columns or "terms" not in df.columns:
            return df
        return df.selectExpr(
            "*",
            *(f"terms['{term_of(column)}'] AS {column}" for column in missing_columns),
        )


def apply_facets(
    records: DataFrame, facets: Sequence[Facet], source: DataFrame | None = None
) -> DataFrame:
    """Add one column per facet. All are added to the same row, so no regrouping is needed.

    ``source`` holds the core rows the records were derived from. If given, each facet's ``survey``
    scans it in the background, which avoids running the id filter a second time.
    """
    used_names = {
        "verbatim",
        "issues",
        *CORE_COLUMNS,
        *(column.lower() for column in records.columns),
    }
    for facet in facets:
        if facet.name.lower() in used_names:
            raise ValueError(f"the name of facet '{facet.name}' is already in use")
        used_names.add(facet.name.lower())
    with side_by_side(records.sparkSession) as submit:
        facets_to_precompute = [
            facet for facet in facets if facet.survey and source is not None
        ]
        futures = {
            facet: submit(facet.after_survey, source) for facet in facets_to_precompute
        }
        for facet in facets:
            records = (futures[facet].result() if facet in futures else facet).add_to(
                records
            )
    return records
