"""Stable surrogate keys for records, so that links and citations survive republishing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.functions.sql import with_columns, aliased_columns
from specimill.operators.identity import unique_ids
from specimill.operators.ordered import OrderedGroups, with_global_row_number
from specimill.runtime import files
from specimill.runtime.workspace import materialize, scratch
from specimill.sinks.table import KeyedTable
from specimill.sources.archives import Archives
from specimill.sources.deliveries import open_deliveries
from specimill.sources.packaging import OK

_NATURAL_KEY_COLUMNS = ["dataset_key", "id"]
_VERSION_ORDER = ["run", "delivered_at", "archive_key"]


@dataclass(frozen=True)
class SurrogateKeyRegistry:
    """Registry of consecutive surrogate keys starting at 1, stored in a table at ``path``.

    A record's natural key is its dataset and id. Its surrogate key is preserved when its terms
    change, and is restored if the record is removed and later republished.
    """

    spark: SparkSession
    path: str
    staging_path: str

    @property
    def entries(self) -> KeyedTable:
        """Each version's records with their ``record_key``, ``first_archive_key`` and ``status``.

        The status is NEW, KEPT (present in the previous version) or RETURNED (republished after
        removal). The ledger tracks registered deliveries and is committed together with their keys.
        """
        return KeyedTable(
            self.spark, self.path, ["archive_key", "id"], unit=["archive_key"]
        )

    def enter(self, deliveries: DataFrame) -> None:
        """Register new deliveries, ordering them after all previously registered ones."""
        existing_ledger = self.entries.ledger()
        if existing_ledger is not None:
            deliveries = deliveries.join(existing_ledger, "archive_key", "left_anti")
            if deliveries.isEmpty():
                return
        with scratch(self.spark), files.ScratchFolder(
            self.staging_path, "deliveries"
        ) as temp_dir:
            archives = open_deliveries(deliveries, temp_dir)
            ledger = with_columns(
                archives.statuses(), run=str(_max_or_zero(existing_ledger, "run") + 1)
            )
            ledger = ledger.select("dataset_key", *_VERSION_ORDER, "status")
            versions = (
                ledger
                if existing_ledger is None
                else ledger.unionByName(existing_ledger)
            )
            keyed_records = self._with_keys(_read_versioned_ids(archives, versions))
            self.entries.commit(self.entries.stage(keyed_records, ledger))

    def _with_keys(self, records: DataFrame) -> DataFrame:
        existing = self.entries.read() if self.entries.exists() else None
        first_archive_expr = f"min_by(archive_key, struct({', '.join(_VERSION_ORDER)}))"
        new_ids = records.groupBy(*_NATURAL_KEY_COLUMNS).agg(
            *aliased_columns(first_archive_key=first_archive_expr)
        )
        membership = records.select("archive_key", "id")
        if existing is not None:
            existing_keys = existing.filter("status = 'NEW'").select(
                *new_ids.columns, "record_key"
            )
            new_ids = new_ids.join(existing_keys, _NATURAL_KEY_COLUMNS, "left_anti")
            membership = membership.union(existing.select(*membership.columns))
        keys = with_global_row_number(
            materialize(new_ids), _NATURAL_KEY_COLUMNS, "record_key"
        )
        keys = with_columns(
            keys, record_key=f"record_key + {_max_or_zero(existing, 'record_key')}"
        )
        keys = keys if existing is None else keys.unionByName(existing_keys)

        membership = membership.selectExpr(
            "archive_key AS previous", "id", "true AS was_held"
        )
        joined = records.join(keys, _NATURAL_KEY_COLUMNS).join(
            membership, ["previous", "id"], "left"
        )
        status_expr = "if(archive_key = first_archive_key, 'NEW', if(was_held, 'KEPT', 'RETURNED'))"
        columns = (
            "archive_key",
            "id",
            "dataset_key",
            "record_key",
            "first_archive_key",
        )
        return joined.select(*columns, *aliased_columns(status=status_expr))


def _read_versioned_ids(archives: Archives, versions: DataFrame) -> DataFrame:
    """Read record ids from valid archives, each with the ``previous`` version of its dataset."""
    valid_versions = versions.filter(f"status = '{OK}'").drop("status")
    by_dataset = OrderedGroups.measured_on(valid_versions, ["dataset_key"])
    history = materialize(
        by_dataset.with_previous(valid_versions, _VERSION_ORDER, previous="archive_key")
    )
    records = unique_ids(archives.core_rows(), content=["terms"], scope=["archive_key"])
    return materialize(
        records.select("archive_key", "id").join(history, "archive_key"), "records"
    )


def _max_or_zero(df: DataFrame | None, column: str) -> int:
    return 0 if df is None else df.selectExpr(f"coalesce(max({column}), 0)").first()[0]
