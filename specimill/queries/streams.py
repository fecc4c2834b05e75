"""Streaming jobs, run as backfills of the stored tables.

Each table is replayed in full as several unordered batches. The stream is stopped after every
batch and restarted from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from specimill.facets.standard import location_facet, taxon_facet
from specimill.plans.republish import DatasetIndex
from specimill.plans.revise import RevisedIndex
from specimill.queries.digest import digest
from specimill.queries.inputs import QueryInputs
from specimill.streaming import monitors
from specimill.streaming.attach import attach_media, read_attachments
from specimill.streaming.indexing import index_deliveries, index_revisions
from specimill.streaming.running import Replay, catch_up, upsert_stream
from specimill.terms import DATE_COLUMNS, NAME_COLUMNS, PLACE_COLUMNS, RECORD_COLUMNS

NUM_BATCHES = 3


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index archives as they arrive and summarize the index for each dataset."""
    inputs = QueryInputs(spark, data_dir)
    deliveries = _create_replay(inputs, inputs.table("archives"), "archive_key")
    index = DatasetIndex(
        spark,
        inputs.new_path("datasets"),
        inputs.new_path("staging"),
        inputs.core_facets(),
    )
    _backfill(inputs, index_deliveries(deliveries.stream, index), deliveries)
    return index.overview()


def stream_revisions_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update an index of enriched documents from a stream of revisions."""
    inputs = QueryInputs(spark, data_dir)
    revisions = _create_replay(
        inputs, inputs.table("occurrence_revisions"), "revision_key"
    )
    lookups = [
        location_facet(inputs.countries().stored()),
        taxon_facet(inputs.taxonomy().stored()),
    ]
    index = RevisedIndex(
        inputs.new_table("index", "id"),
        inputs.new_table("quarantine", "revision_key"),
        inputs.facets(["basic", "temporal"]) + lookups,
    )
    _backfill(inputs, index_revisions(revisions.stream, index), revisions)
    columns = ("basis_of_record", "date_start", "country_code", "accepted_key")
    return digest(index.documents(), "id", "revision_key", *columns)


def stream_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream occurrence rows and return the latest status emitted for each id."""
    inputs = QueryInputs(spark, data_dir)
    return _run_monitor(inputs, inputs.table("occurrences"), monitors.id_statuses, "id")


def stream_attach_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join media rows to core rows harvested within an hour, retaining unmatched media rows."""
    inputs = QueryInputs(spark, data_dir)
    core = inputs.table("occurrences").select("id", "dataset_key", "harvested_at")
    media = inputs.table("multimedia").select(
        "coreid", "media_identifier", "harvested_at"
    )
    replays = [_create_replay(inputs, table, "harvested_at") for table in (core, media)]
    log_path = inputs.new_path("attachments")
    _backfill(
        inputs, attach_media(*(replay.stream for replay in replays), log_path), *replays
    )
    return read_attachments(spark, log_path)


def stream_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of incoming rows with invalid terms or dates, per dataset and hour."""
    inputs = QueryInputs(spark, data_dir)

    def compute_rates(rows: DataFrame) -> DataFrame:
        return monitors.hourly_issue_rates(rows, inputs.table("vocabularies"))

    return _run_monitor(
        inputs,
        _read_harvested_rows(inputs, *RECORD_COLUMNS, *DATE_COLUMNS),
        compute_rates,
        "dataset_key",
        "hour_start",
    )


def stream_harvest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each dataset's harvests into runs separated by gaps of more than 30 minutes."""
    inputs = QueryInputs(spark, data_dir)
    slots = _run_monitor(
        inputs,
        _read_harvested_rows(inputs),
        monitors.harvest_slots,
        "dataset_key",
        "slot",
    )
    return monitors.sessionize_harvests(slots)


def stream_first_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the first record of each species in each country."""
    inputs = QueryInputs(spark, data_dir)

    def build_alerts(rows: DataFrame) -> DataFrame:
        return monitors.first_country_records(
            rows, inputs.countries().stored(), inputs.taxonomy().stored()
        )

    return _run_monitor(
        inputs,
        _read_harvested_rows(inputs, *PLACE_COLUMNS, *NAME_COLUMNS),
        build_alerts,
        "country_code",
        "species_key",
    )


def _read_harvested_rows(inputs: QueryInputs, *cells: str) -> DataFrame:
    return inputs.table("occurrences").selectExpr(
        "id", "dataset_key", "harvested_at", *cells
    )


def _create_replay(inputs: QueryInputs, table: DataFrame, *batch_keys: str) -> Replay:
    return Replay.of(table, inputs.new_path("replay"), NUM_BATCHES, batch_keys)


def _backfill(inputs: QueryInputs, writer: DataStreamWriter, *replays: Replay) -> None:
    checkpoint_path = inputs.new_path("progress")
    for batch in range(NUM_BATCHES):
        for replay in replays:
            replay.deliver(batch)
        catch_up(inputs.spark, writer, checkpoint_path)


def _run_monitor(
    inputs: QueryInputs,
    rows: DataFrame,
    monitor: Callable[[DataFrame], DataFrame],
    *key: str
) -> DataFrame:
    replay = _create_replay(inputs, rows, "id", "harvested_at")
    table = inputs.new_table("monitor", *key)
    _backfill(inputs, upsert_stream(monitor(replay.stream), table), replay)
    return table.read()
