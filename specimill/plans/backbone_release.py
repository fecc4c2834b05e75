"""Migrate stored records to a new release of the backbone taxonomy."""

from pyspark.sql import DataFrame

from specimill.facets.taxon import interpret_taxonomy
from specimill.lookups.names import NameLookup
from specimill.runtime.workspace import materialize_with_count
from specimill.sinks.table import KeyedTable


def apply_backbone_edits(backbone: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the backbone by ``taxon_key``, deleting taxa marked ``withdrawn``."""
    unchanged = backbone.join(edits, "taxon_key", "left_anti")
    return unchanged.unionByName(edits.filter("NOT withdrawn").drop("withdrawn"))


def rematch_records(table: KeyedTable, backbone: DataFrame) -> DataFrame:
    """Update the ``taxon`` and ``species_key`` of stored records against a new backbone.

    Every distinct name is rematched, since an edit to any candidate can change the best match. Only
    changed records are written. They are also returned, with their ``old_taxon``.
    """
    stored = table.read()
    previous = stored.withColumnsRenamed(
        {"taxon": "old_taxon", "species_key": "old_species_key"}
    )
    rematched = interpret_taxonomy(previous, NameLookup.of(backbone))
    changed, changed_count = materialize_with_count(
        rematched.filter(
            "NOT (taxon <=> old_taxon AND species_key <=> old_species_key)"
        )
    )
    if changed_count:
        table.commit(table.stage(changed.selectExpr(*stored.columns)))
    return changed
