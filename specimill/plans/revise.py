"""Apply record revisions to an index and reconcile it against its source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from specimill.facets.base import Facet
from specimill.functions.sql import pushdown_barrier, with_columns
from specimill.functions.text import is_filled
from specimill.operators.documents import build_documents, parse_documents
from specimill.operators.packing import pack_column, unpacked
from specimill.operators.revisions import REVISION_ORDER, get_latest_revisions
from specimill.operators.verbatim import nest_extensions, term_struct, with_terms
from specimill.runtime.workspace import materialize_with_count, scratch
from specimill.sinks.table import KeyedTable
from specimill.terms import CONTENT_COLUMNS, term_of


@dataclass(frozen=True)
class RevisedIndex:
    """An index keyed by ``id``, and a quarantine table keyed by ``revision_key``.

    The index's ledger tracks each revised id's latest revision, including withdrawals, so
    late-arriving older revisions are ignored.
    """

    index: KeyedTable
    quarantine: KeyedTable
    facets: Sequence[Facet]
    extensions: Mapping[str, DataFrame] = field(default_factory=dict)

    def apply(self, revisions: DataFrame) -> None:
        """Upsert and delete documents. Only the revised records are interpreted."""
        blank_id_revisions = revisions.filter(f"NOT {is_filled('id')}").dropDuplicates(
            ["revision_key"]
        )
        self.quarantine.commit(self.quarantine.stage(blank_id_revisions))
        with scratch(revisions.sparkSession):
            self._apply_winners(revisions)

    def _apply_winners(self, revisions: DataFrame) -> None:
        new_revisions = self.index.newer_than_ledger(
            get_latest_revisions(with_terms(revisions)), REVISION_ORDER
        )
        new_revisions, count = materialize_with_count(new_revisions)
        if not count and self.index.exists():
            return
        records = new_revisions.filter("NOT withdrawn")
        revised_ids = records.selectExpr("id AS coreid")
        extensions = {
            row_type: rows.join(revised_ids, "coreid", "left_semi")
            for row_type, rows in self.extensions.items()
        }
        documents = build_documents(
            nest_extensions(records, extensions), self.facets, ["revision_key"]
        )
        self.index.commit(
            self.index.stage(
                documents, ledger=new_revisions.select("id", *REVISION_ORDER)
            )
        )

    def documents(self) -> DataFrame:
        """Return the current documents with their ``revision_key``, null if never revised."""
        stored = self.index.read()
        return (
            stored
            if "revision_key" in stored.columns
            else with_columns(stored, revision_key="bigint(NULL)")
        )


def reconcile_index(documents: DataFrame, source: DataFrame) -> DataFrame:
    """Return the ids where stored documents differ from ``get_current_records``, without writing.

    ``drift`` is MISSING if only the source has the id, EXTRA if only the index has it, and STALE if
    their core terms differ, in which case ``changed_terms`` lists them.
    """
    terms = sorted(map(term_of, CONTENT_COLUMNS))
    core_schema = ", ".join(f"{term}: string" for term in terms)
    indexed = parse_documents(
        documents, verbatim=f"struct<core: struct<{core_schema}>>"
    )
    indexed = pack_column(
        indexed.selectExpr("id", "verbatim.core AS indexed"), "indexed"
    )
    expected = f"if(withdrawn, NULL, {term_struct(CONTENT_COLUMNS)}) AS wanted"
    compared = indexed.join(
        source.selectExpr("id", "revision_key", expected), "id", "full"
    )
    compared = with_columns(
        unpacked(compared, "indexed"), indexed=pushdown_barrier("indexed")
    )

    changed_terms = ", ".join(
        f"if(indexed.{t} <=> wanted.{t}, NULL, '{t}')" for t in terms
    )
    drift = """CASE
        WHEN indexed IS NULL THEN if(wanted IS NULL, NULL, 'MISSING')
        WHEN wanted IS NULL THEN 'EXTRA'
        WHEN changed != '' THEN 'STALE'
    END"""
    compared = with_columns(
        with_columns(compared, changed=f"concat_ws(',', {changed_terms})"), drift=drift
    )
    return compared.filter("drift IS NOT NULL").selectExpr(
        "id",
        "drift",
        "revision_key",
        "if(drift = 'STALE', changed, NULL) AS changed_terms",
    )
