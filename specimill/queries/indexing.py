"""End-to-end indexing jobs. Each writes an index and returns a digest read back from it."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics.species import country_checklist
from specimill.facets.base import Facet
from specimill.facets.standard import all_facets, enriched_facets
from specimill.facets.taxon import interpret_taxonomy
from specimill.functions.sql import aliased_columns
from specimill.operators.documents import build_documents
from specimill.operators.revisions import get_current_records
from specimill.operators.verbatim import build_records_from_tables
from specimill.plans import revise
from specimill.plans.archive_to_index import archive_to_index
from specimill.plans.backbone_release import apply_backbone_edits, rematch_records
from specimill.plans.collection import CollectionIngest
from specimill.plans.export import harvest_members
from specimill.plans.mirror import SearchMirror
from specimill.plans.protect import publish_protected
from specimill.plans.republish import DatasetIndex
from specimill.plans.stable_keys import SurrogateKeyRegistry
from specimill.plans.stored_facets import FacetTables
from specimill.queries.digest import digest
from specimill.queries.inputs import INITIAL_LOAD_CUTOFF, QueryInputs
from specimill.runtime import files
from specimill.runtime.workspace import materialize
from specimill.sinks.archives import write_archive_folder
from specimill.sinks.batches import BatchLimits
from specimill.sinks.bulk import PayloadFolder, read_bulk
from specimill.sinks.table import TableFolder
from specimill.sources.deliveries import land_deliveries

INDEX_NAME = "occurrence"

_LOOKUP_TABLES = ("vocabularies", "boundaries", "backbone")
_BATCH_LIMITS = BatchLimits(max_documents=20_000, max_bytes=64 << 20)
_FIRST_WEEK_FILTER = "revised_at < TIMESTAMP_NTZ '2025-04-05 00:00:00'"


def archive_to_index_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the harvested tables, written as an archive, with the core facets only."""
    inputs = QueryInputs(spark, data_dir)
    return digest(
        _build_harvest_index(inputs, inputs.core_facets()),
        "id",
        "basis_of_record",
        "individual_count",
        "date_start",
        "date_end",
        "media_items",
        "core_terms",
        "extension_rows",
    )


def archive_to_index_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the harvested tables, written as an archive, with location and taxonomy lookups."""
    inputs = QueryInputs(spark, data_dir)
    return digest(
        _build_harvest_index(
            inputs, enriched_facets(*map(inputs.table, _LOOKUP_TABLES))
        ),
        "id",
        "basis_of_record",
        "date_start",
        "latitude",
        "longitude",
        "country_code",
        "elevation_m",
        "match_type",
        "accepted_key",
        "accepted_name",
        "media_items",
    )


def archive_to_index_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the harvested tables, written as an archive, with all six facets."""
    inputs = QueryInputs(spark, data_dir)
    return digest(
        _build_harvest_index(inputs, all_facets(*map(inputs.table, _LOOKUP_TABLES))),
        "id",
        "basis_of_record",
        "date_start",
        "country_code",
        "accepted_key",
        "media_items",
        "measurement_items",
        "numeric_items",
        "max_value_num",
        "first_determined",
    )


def ingest_archive_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a directory of all delivered archives with all six facets, skipping invalid ones."""
    inputs = QueryInputs(spark, data_dir)
    job = _create_collection_ingest(inputs, inputs.facets())
    job.run()
    return digest(
        job.index.read(),
        "bigint(archive_key) AS archive_key",
        "id",
        "basis_of_record",
        "date_start",
        "country_code",
        "accepted_key",
        "media_items",
        "measurement_items",
        "extension_rows",
    )


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest interrupted between staging and committing a wave, then rerun it twice."""
    inputs = QueryInputs(spark, data_dir)
    job = _create_collection_ingest(inputs, inputs.core_facets())
    wave_size = math.ceil(len(files.children(job.archives_folder)) / 2)
    first_run = replace(job, archives_per_wave=max(wave_size, 1)).staged_waves()
    job.index.commit(next(first_run))
    next(first_run, None)
    first_run.close()
    job.run()
    job.run()

    aggregations = aliased_columns(
        documents="count(*)", flagged="count_if(issue_count > 0)"
    )
    document_counts = job.index.read().groupBy("archive_key").agg(*aggregations)
    report = job.finished().join(document_counts, "archive_key", "left")
    return report.selectExpr(
        "bigint(archive_key) AS archive_key",
        "status",
        "coalesce(documents, 0) AS documents",
        "coalesce(flagged, 0) AS documents_with_issues",
        "run AS finished_in_run",
    )


def republish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the initial deliveries, then overwrite datasets with their later deliveries."""
    inputs = QueryInputs(spark, data_dir)
    index = DatasetIndex(
        spark,
        inputs.new_path("datasets"),
        inputs.new_path("staging"),
        inputs.core_facets(),
    )
    deliveries = inputs.table("archives")
    index.apply(deliveries.filter(f"delivered_at < {INITIAL_LOAD_CUTOFF}"))
    index.apply(deliveries.filter(f"delivered_at >= {INITIAL_LOAD_CUTOFF}"))
    output_columns = ("scientific_name", "date_start", "media_items")
    return digest(
        index.documents.read(), "dataset_key", "id", "archive_key", *output_columns
    )


def apply_revisions_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the harvested records, then apply the revisions to the index."""
    inputs = QueryInputs(spark, data_dir)
    facets = inputs.core_facets()
    index = inputs.new_table(INDEX_NAME, "id")
    index.create(inputs.documents(facets))
    quarantine = inputs.new_table("quarantine", "revision_key")
    revised_index = revise.RevisedIndex(index, quarantine, facets, inputs.extensions())
    revised_index.apply(inputs.table("occurrence_revisions"))
    output_columns = ("dataset_key", "basis_of_record", "date_start", "media_items")
    return digest(revised_index.documents(), "id", "revision_key", *output_columns)


def sync_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror an index, apply weekly revisions, and list the requests that sync the mirror."""
    inputs = QueryInputs(spark, data_dir)
    facets = inputs.core_facets()
    index = inputs.new_table(INDEX_NAME, "id")
    index.create(inputs.documents(facets))
    payloads = PayloadFolder(inputs.new_path("payloads"), compression="gzip")
    mirror = SearchMirror(index, payloads, INDEX_NAME)
    old_version = mirror.catch_up()

    quarantine = inputs.new_table("quarantine", "revision_key")
    revised_index = revise.RevisedIndex(index, quarantine, facets, inputs.extensions())
    for week_filter in (_FIRST_WEEK_FILTER, f"NOT {_FIRST_WEEK_FILTER}"):
        revised_index.apply(inputs.table("occurrence_revisions").filter(week_filter))
    new_version = mirror.catch_up()

    requests = read_bulk(spark, payloads.folder_of(INDEX_NAME, new_version)).filter(
        f"{new_version} > {old_version}"
    )
    requests = requests.select(
        *aliased_columns(id="doc_id", action="if(doc IS NULL, 'delete', 'index')"),
        "doc",
    )
    output_columns = ("dataset_key", "basis_of_record", "date_start", "media_items")
    return digest(requests, "id", "action", *output_columns)


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an index of the harvested records against their state after the revisions."""
    inputs = QueryInputs(spark, data_dir)
    index = inputs.new_table(INDEX_NAME, "id")
    index.create(
        build_documents(build_records_from_tables(inputs.table("occurrences"), {}), [])
    )
    source = get_current_records(inputs.records(), inputs.table("occurrence_revisions"))
    return revise.reconcile_index(index.read(), source)


def reindex_after_backbone_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch stored records to the next taxonomy release, and list those whose taxon changed."""
    inputs = QueryInputs(spark, data_dir)
    records_table = inputs.new_table("records", "id")
    records_table.create(interpret_taxonomy(inputs.records(), inputs.taxonomy()))
    release = materialize(
        apply_backbone_edits(inputs.table("backbone"), inputs.table("backbone_edits")),
        "backbone",
    )
    diff_columns = [
        f"{column}.{field} AS {prefix}_{field}"
        for field in ("match_type", "accepted_key", "family")
        for prefix, column in (("old", "old_taxon"), ("new", "taxon"))
    ]
    return (
        rematch_records(records_table, release)
        .filter("taxon != old_taxon")
        .selectExpr("id", *diff_columns)
    )


def stored_facets_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each facet to its own table, then index documents built only from those tables."""
    inputs = QueryInputs(spark, data_dir)
    facet_tables = FacetTables(spark, inputs.new_path("facets"))
    harvested = inputs.table("occurrences")
    facet_tables.store(
        build_records_from_tables(harvested, inputs.extensions()),
        inputs.facets(),
        harvested,
    )
    indexes = TableFolder(spark, inputs.new_path("indexes"))
    facet_tables.index(indexes, INDEX_NAME, _BATCH_LIMITS)
    return digest(
        indexes.table(INDEX_NAME).read(),
        "id",
        "doc",
        "array_join(defaulted, ',') AS defaulted",
        "basis_of_record",
        "date_start",
        "country_code",
        "accepted_key",
        "media_items",
        "measurement_items",
    )


def publish_protected_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the index, generalising the locations of single-country species."""
    inputs = QueryInputs(spark, data_dir)
    indexes = TableFolder(spark, inputs.new_path("indexes"))
    backbone = inputs.table("backbone")
    indexes.create(INDEX_NAME, inputs.documents(inputs.facets()), _BATCH_LIMITS)
    occurrences = inputs.occurrences(
        "id", "dataset_key", "country_code", "species_key", "year", "issues"
    )
    sensitive_species = country_checklist(occurrences, backbone).filter("only_here")
    publish_protected(
        indexes.table(INDEX_NAME).read(), sensitive_species, backbone, indexes, "public"
    )
    output_columns = (
        "latitude",
        "longitude",
        "country_code",
        "locality",
        "elevation_m",
        "core_term_names",
    )
    return digest(indexes.table("public").read(), "id", "is_protected", *output_columns)


def assign_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to records in the initial deliveries, then in the later ones."""
    inputs = QueryInputs(spark, data_dir)
    registry = SurrogateKeyRegistry(
        spark, inputs.new_path("keys"), inputs.new_path("staging")
    )
    registry.enter(
        inputs.table("archives").filter(f"delivered_at < {INITIAL_LOAD_CUTOFF}")
    )
    registry.enter(inputs.table("archives"))
    return registry.entries.read()


def _build_harvest_index(inputs: QueryInputs, facets: Sequence[Facet]) -> DataFrame:
    indexes = TableFolder(inputs.spark, inputs.new_path("indexes"))
    with files.ScratchFolder(inputs.new_path("harvest"), "archive") as archive_dir:
        write_archive_folder(
            harvest_members(inputs.table("occurrences"), inputs.extensions()),
            archive_dir,
        )
        staging_dir = inputs.new_path("staging")
        archive_to_index(
            inputs.spark,
            archive_dir,
            staging_dir,
            indexes,
            INDEX_NAME,
            facets,
            _BATCH_LIMITS,
        )
    return indexes.table(INDEX_NAME).read()


def _create_collection_ingest(
    inputs: QueryInputs, facets: Sequence[Facet]
) -> CollectionIngest:
    archives_dir = inputs.new_path("archives")
    files.make_folder(archives_dir)
    materialize(land_deliveries(inputs.table("archives"), archives_dir), "landed")
    staging_dir = inputs.new_path("staging")
    indexes_dir = inputs.new_path("indexes")
    return CollectionIngest(
        inputs.spark, archives_dir, staging_dir, indexes_dir, INDEX_NAME, facets
    )
