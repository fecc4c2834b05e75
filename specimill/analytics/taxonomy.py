"""Taxonomy curation and browsing: synonym resolution, tree rollups and fuzzy name matching.

Chains are traversed by pointer doubling, so a chain of length n takes about log2(n) joins.
"""

from pyspark.sql import DataFrame

from specimill.facets.taxon import interpret_taxonomy, parse_names
from specimill.functions.sql import with_columns, aliased_columns
from specimill.lookups.names import NameLookup
from specimill.operators.similar_text import find_similar_texts
from specimill.runtime.workspace import materialize, materialize_with_count


def resolve_synonyms(backbone: DataFrame) -> DataFrame:
    """Resolve each row's synonym chain to its accepted taxon and count the hops.

    ``status`` is ACCEPTED, RESOLVED, DANGLING if the chain is broken, or CYCLE if it loops.
    """
    paths = backbone.selectExpr(
        "taxon_key",
        "accepted_key AS reached",
        "bigint(accepted_key != taxon_key) AS hops",
        "if(accepted_key = taxon_key, 'ACCEPTED', NULL) AS status",
        "if(accepted_key = taxon_key, canonical_name, NULL) AS name",
    )
    status_expr = """CASE
        WHEN onward IS NULL THEN 'DANGLING'
        WHEN onward.status = 'ACCEPTED' THEN 'RESOLVED'
        ELSE onward.status
    END"""
    # Each iteration resolves at least one row of every unresolved acyclic chain, so an unchanged
    # count means only cycles remain.
    previous_count, unresolved_count = None, -1
    while unresolved_count not in (0, previous_count):
        next_paths = paths.selectExpr(
            "taxon_key AS reached", "struct(reached, hops, status, name) AS onward"
        )
        extended_paths = paths.filter("status IS NULL").join(
            next_paths, "reached", "left"
        )
        extended_paths = extended_paths.selectExpr(
            "taxon_key",
            "onward.reached",
            "hops + onward.hops",
            status_expr,
            "onward.name",
        )
        previous_count = unresolved_count
        paths, unresolved_count = materialize_with_count(
            paths.filter("status IS NOT NULL").union(extended_paths), "status IS NULL"
        )
    is_resolved = "status IN ('ACCEPTED', 'RESOLVED')"
    return paths.selectExpr(
        "taxon_key",
        "coalesce(status, 'CYCLE') AS status",
        f"if({is_resolved}, reached, NULL) AS final_key",
        "name AS final_name",
        f"if({is_resolved}, int(hops), NULL) AS hops",
    )


def lineages(backbone: DataFrame) -> DataFrame:
    """Return the ``keys`` and ``names`` of each taxon and its ancestors, in child-to-root order.

    A lineage ends at a root, at a missing parent, or just before a cycle would repeat a taxon.
    """
    paths = backbone.selectExpr(
        "taxon_key",
        "array(taxon_key) AS keys",
        "array(canonical_name) AS names",
        "parent_key AS next",
    )
    pending = True
    while pending:
        next_paths = paths.selectExpr(
            "taxon_key AS next", "struct(keys, names, next) AS onward"
        )
        joined = with_columns(
            paths.filter("next IS NOT NULL").join(next_paths, "next", "left"),
            longer="coalesce(array_union(keys, onward.keys), keys)",
        )
        extended_paths = joined.selectExpr(
            "taxon_key",
            "longer",
            "coalesce(slice(concat(names, onward.names), 1, size(longer)), names)",
            "if(size(longer) = size(keys) + size(onward.keys), onward.next, NULL)",
        )
        paths, pending = materialize_with_count(
            paths.filter("next IS NULL").union(extended_paths), "next IS NOT NULL"
        )
    return paths.drop("next")


def tree_counts(occurrences: DataFrame, backbone: DataFrame) -> DataFrame:
    """Count records and distinct species in each taxon's subtree, omitting empty subtrees."""
    paths = lineages(backbone)
    direct_counts = (
        occurrences.filter("accepted_key IS NOT NULL")
        .groupBy("accepted_key", "species_key")
        .count()
    )
    with_lineage = direct_counts.join(
        paths.selectExpr("taxon_key AS accepted_key", "keys"), "accepted_key"
    )
    counts = with_columns(with_lineage, taxon_key="explode(keys)").groupBy("taxon_key")
    counts = counts.agg(
        *aliased_columns(
            own_records="sum(if(accepted_key = taxon_key, count, 0))",
            records="sum(count)",
            species="count(DISTINCT species_key)",
        )
    )
    enriched = counts.join(paths, "taxon_key").join(backbone, "taxon_key")
    return enriched.selectExpr(
        "taxon_key",
        "canonical_name",
        "taxon_rank",
        "size(names) - 1 AS depth",
        "array_join(reverse(names), '|') AS lineage",
        "own_records",
        "records",
        "species",
    )


def name_suggestions(
    records: DataFrame,
    backbone: DataFrame,
    max_distance: int = 2,
    max_suggestions: int = 3,
) -> DataFrame:
    """Suggest the closest backbone names, from any genus, for each unmatched species name."""
    name_counts = records.groupBy(
        "scientific_name", "kingdom", "family", "genus", "specific_epithet"
    ).count()
    match_results = parse_names(
        interpret_taxonomy(name_counts, NameLookup.of(backbone))
    )
    unmatched = match_results.groupBy("parsed_name.canonical_name").agg(
        *aliased_columns(
            records="sum(count) FILTER (WHERE taxon.match_type IN ('NONE', 'HIGHER_RANK'))"
        )
    )
    unmatched = materialize(unmatched.filter("records > 0")).filter(
        "contains(canonical_name, ' ')"
    )
    unmatched = unmatched.toDF("wanted", "records")

    backbone_names = backbone.selectExpr("canonical_name AS known", "taxon_key")
    candidates = find_similar_texts(
        unmatched.select("wanted"), backbone_names.select("known"), max_distance
    )
    rank_expr = "row_number() OVER (PARTITION BY wanted ORDER BY distance, taxon_key)"
    ranked = with_columns(candidates.join(backbone_names, "known"), place=rank_expr)
    return unmatched.join(
        ranked.filter(f"place <= {max_suggestions}"), "wanted"
    ).selectExpr(
        "wanted AS canonical_name",
        "place AS suggestion_no",
        "records",
        "taxon_key",
        "known AS suggested_name",
        "distance",
    )
