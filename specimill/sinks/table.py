"""A keyed, merge-on-read Parquet table with atomic commits.

A commit writes one new part folder and then one small version file that lists the table's parts.
Readers use the latest version file, so an interrupted job leaves the previous version intact, and
write cost scales with the delta rather than the table. Reads filter out superseded rows by
broadcasting the keys changed by later parts, so stored rows are never shuffled.

A large, heavily updated table is hash-bucketed by key. When the keys of its recent deltas become
too large to broadcast, those deltas are partitioned into the buckets, and only buckets whose deltas
are large relative to their base are compacted. See ``sinks.buckets`` for details.

A single writer is assumed. A writer that detects a concurrent commit fails rather than overwriting
it. This is an optimistic check just before the version file is written, not a lock.

An earlier version stays readable until its folders are deleted, which a bookmark prevents.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specimill.functions.sql import with_columns, aliased_columns
from specimill.runtime import files
from specimill.runtime.settings import BROADCAST_BYTES, BUCKET_BYTES
from specimill.runtime.workspace import materialize
from specimill.sinks import buckets
from specimill.sinks.batches import BatchLimits, with_batch_numbers
from specimill.sinks.versions import VersionLog

# Document batch limits that produce well-sized Parquet files.
FILE_LIMITS = BatchLimits(max_documents=500_000, max_bytes=512 << 20)

# Documents repeat their field names, so zstd output is about half the size of Snappy's.
INDEX_COMPRESSION = "zstd"

# Beyond this many recent parts, the newest are merged into one.
MOST_PARTS = 16

# A table is rebucketed when it exceeds the target size of its buckets by this factor.
_GROWTH_FACTOR = 4

# Per-key broadcast overhead, in addition to the key's string length.
_KEY_OVERHEAD_BYTES = 64

# Part folders that this process has created and not yet removed, keyed by path.
_staged_folders: dict[str, files.ScratchFolder] = {}
_committed_folders: dict[str, files.ScratchFolder] = {}


class IndexExistsError(FileExistsError):
    """The index being created already exists."""


class InvalidKeyError(ValueError):
    """A write contains a duplicate or null key."""


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``, with one row per ``key``.

    A delta replaces whole units, which are groups of rows that share the ``unit`` columns. The unit
    key defaults to the row key but may be a prefix of it, such as a dataset id. A delta may include
    a ledger with one row per unit it supersedes. The ledger is committed atomically with the rows,
    so it can record deletions, versions or completed work.

    A full load is written once, with its existing partitioning. The table is bucketed when its
    deltas require it or it is compacted, or from the start if ``least_buckets`` is above one.
    ``compression`` overrides the session's Parquet codec.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    unit: Sequence[str] | None = None
    limits: BatchLimits | None = None
    least_buckets: int = 1
    compression: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table with the key and unit it was last written with."""
        versions = VersionLog(path)
        if not (metadata := versions.origin(versions.newest())):
            raise FileNotFoundError(f"there is no table that states its key at {path}")
        return cls(spark, path, metadata["key"], metadata["unit"])

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.path)

    def exists(self) -> bool:
        return self.versions.newest() > 0

    def require_absent(self) -> None:
        if self.exists():
            raise IndexExistsError(f"there already is a table at {self.path}")

    def create(self, rows: DataFrame) -> None:
        self.require_absent()
        self._publish([self._loaded(rows)], changes=None, after=0)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self._publish([self._loaded(rows)], changes=None, after=self.versions.newest())

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing all existing rows that have the same unit key."""
        self.commit(self._checked(self.stage(rows)))

    def delete(self, unit_keys: DataFrame) -> None:
        """Delete the given units' rows, but not their ledger rows. Unknown keys are ignored."""
        schema = StructType.fromJson(self._existing_parts()[-1]["rows"])
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        part = self._write({"rows": empty_df, "keys": self._distinct(unit_keys)})
        self.commit(part | {"settles": ["keys"]})

    def stage(self, rows: DataFrame, ledger: DataFrame | None = None) -> dict:
        """Write a delta that is invisible to readers until committed. Its keys must be unique."""
        if ledger is None:
            return self._write({"rows": rows}) | {"settles": ["rows"]}
        return self._write({"rows": rows, "ledger": ledger}) | {"settles": ["ledger"]}

    def commit(self, part: dict) -> None:
        """Commit a staged delta, creating the table if needed.

        The commit can be retried with the same part after a ``ConcurrentWriteError``.
        """
        parts = self.versions.parts(version := self.versions.newest())
        parts.append(self._measured(part) if parts else part)
        self._publish(self._tidied(parts), changes=parts[-1:], after=version)
        self._adopt(parts)

    def compact(self) -> None:
        """Rewrite the table as one part, which can be read without a join."""
        parts = self.versions.parts(version := self.versions.newest())
        self._publish([self._compacted(parts)], changes=[], after=version)

    def read(self, version: int | None = None, where: str | None = None) -> DataFrame:
        """Read a version (the latest by default), optionally filtered by a SQL predicate.

        ``where`` is always pushed down to the scans. A filter on the result is not pushed down once
        the changed keys are too large to broadcast.
        """
        return self._rows_of(self._existing_parts(version), where)

    def lookup(
        self,
        unit_keys: DataFrame,
        version: int | None = None,
        project: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows for the given unit keys, scanning only the buckets they hash to.

        Keys are deduplicated, and null or unknown keys match nothing. Keys too large to broadcast
        use a shuffle join, with ``project`` applied first to select only the required data.
        """
        parts = self._existing_parts(version)
        lookup_keys = materialize(self._distinct(unit_keys), "units")
        sizes = self._key_bytes(lookup_keys, parts[0].get("n_buckets", 1))
        rows = project(
            self._rows_of([buckets.restrict_to_buckets(part, sizes) for part in parts])
        )
        if sum(sizes.values()) <= BROADCAST_BYTES.of(self.spark):
            lookup_keys = lookup_keys.hint("broadcast")
        # Use an inner join because Spark would push a semi join below the projection.
        return rows.join(lookup_keys, list(self._unit)).select(rows["*"])

    def written_between(
        self, since: int, until: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the unit keys written in ``(since, until]`` and their rows as of ``until``.

        Returns ``None`` if a ``replace`` or a deleted folder makes that impossible to determine.
        """
        deltas_by_version = [
            self.versions.origin(n).get("changes") for n in range(since + 1, until + 1)
        ]
        deltas = [part for parts in deltas_by_version for part in parts or ()]
        if None in deltas_by_version or not all(
            files.exists(self._folder(part)) for part in deltas
        ):
            return None
        if not deltas:
            empty_df = self.read(until).limit(0)
            return empty_df.select(*self._unit), empty_df
        return self._settled_by(deltas).drop("_part"), self._rows_of(deltas)

    def ledger(self) -> DataFrame | None:
        """Return the latest ledger row per unit, or ``None`` if the table has no ledger yet."""
        return self._ledger_of(self._parts())

    def newer_than_ledger(
        self, changes: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Drop changes that are not newer than their unit's ledger row, based on ``order_by``."""
        ledger = self.ledger()
        version_sql = f"struct({', '.join(order_by)})"
        return (
            changes
            if ledger is None
            else self._unless(changes, ledger, version_sql, "<=")
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted parts and compacted buckets for the owner to delete.

        Excludes folders needed by bookmarked versions and the deltas committed after them.
        """
        live_parts = {}
        unused = []
        retained_versions = self.versions.needed()
        # A part only ever loses buckets, so its earliest metadata covers all later versions.
        for version in reversed(retained_versions):
            deltas = (
                self.versions.origin(version).get("changes")
                if version > retained_versions[0]
                else None
            )
            live_parts |= {
                part["name"]: part
                for part in self.versions.parts(version) + (deltas or [])
            }
        for name in files.children(files.join(self.path, "parts")):
            folder = files.join(self.path, "parts", name)
            unused += (
                buckets.list_compacted_folders(folder, live_parts[name])
                if name in live_parts
                else [folder]
            )
        return unused

    def remove_own_superseded(self) -> None:
        """Delete folders that this process committed and the table no longer uses.

        DataFrames read before the last commit may still need them, so this never runs
        automatically. Use ``unused_folders`` to find folders written by other processes.
        """
        for path in self.unused_folders():
            part_folder, *subfolders = path.rsplit("/", 2)
            if path in _committed_folders:
                _committed_folders.pop(path).remove()
            elif part_folder in _committed_folders:
                _committed_folders[part_folder].remove(*subfolders)

    def _loaded(self, rows: DataFrame) -> dict:
        """Write a full load as one part, bucketed if requested, and validate its keys."""
        return self._checked(self._write({"rows": rows}, self.least_buckets))

    def _tidied(self, parts: list[dict]) -> list[dict]:
        """Merge or compact parts to limit their number and keep recent keys broadcastable."""
        bucketed = [part for part in parts if "buckets" in part]
        recent = parts[len(bucketed) :]
        can_broadcast = self._keys_fit(recent if bucketed else recent[1:])
        if self._is_outgrown(parts) or not (bucketed or can_broadcast):
            return [self._compacted(parts)]
        if bucketed and (
            not can_broadcast
            or buckets.should_compact(self._size(recent), self._size(bucketed))
        ):
            n_base_parts = sum(not part["settles"] for part in bucketed)
            return self._folded(
                self._merged(
                    parts, n_base_parts, len(bucketed), bucketed[0]["n_buckets"]
                )
            )
        if len(recent) > MOST_PARTS:
            return self._merged(parts, len(bucketed), len(parts) - 2)
        return parts

    def _merged(
        self, parts: list[dict], min_index: int, first: int, n_buckets: int = 1
    ) -> list[dict]:
        """Merge ``parts[first:]`` into one delta, extending back at most to ``min_index``.

        An earlier part is included only once the newer ones are comparable in size, which limits
        write amplification however many deltas follow.
        """
        sizes = [self._size([part]) for part in parts]
        while first > min_index and buckets.should_compact(
            sum(sizes[first:]), sizes[first - 1]
        ):
            first -= 1
        deltas = parts[first:]
        frames = self._content_of(parts[first:])
        superseding_kinds = {kind for part in deltas for kind in part["settles"]}
        if n_buckets > 1 or "keys" in superseding_kinds:
            keys = self._settled_by(deltas).drop("_part").distinct()
            frames["keys"] = with_columns(
                keys, **{buckets.UNIT: buckets.bucket_key_text(self._unit)}
            )
            superseding_kinds = {"keys"}
        merged = self._write(frames, n_buckets) | {"settles": sorted(superseding_kinds)}
        return [*parts[:first], self._measured(merged) if first else merged]

    def _folded(self, parts: list[dict]) -> list[dict]:
        """Compact buckets whose deltas have grown too large. Other buckets keep their files."""
        bucket_ids = buckets.find_buckets_to_compact(parts)
        if not bucket_ids:
            return parts
        parts_to_compact, remaining_parts = buckets.separated(parts, bucket_ids)
        base = self._write(self._content_of(parts_to_compact), parts[0]["n_buckets"])
        self._adopt(parts)
        return [base, *remaining_parts]

    def _compacted(self, parts: list[dict]) -> dict:
        return self._write(self._content_of(parts), self._buckets_for(parts))

    def _buckets_for(self, parts: list[dict]) -> int:
        return max(
            self.least_buckets,
            math.ceil(self._size(parts) / BUCKET_BYTES.of(self.spark)),
        )

    def _is_outgrown(self, parts: list[dict]) -> bool:
        """Check whether more buckets are needed. A full load is not rewritten for a small delta."""
        if "buckets" in parts[0]:
            return self._buckets_for(parts) > _GROWTH_FACTOR * parts[0]["n_buckets"]
        has_large_deltas = buckets.should_compact(
            self._size(parts[1:]), self._size(parts[:1])
        )
        return self.least_buckets > 1 or (
            has_large_deltas and self._buckets_for(parts) > 1
        )

    def _size(self, parts: list[dict]) -> int:
        return sum(buckets.total(part, "bytes", 0) for part in parts)

    def _keys_fit(self, parts: list[dict]) -> bool:
        sizes = (
            buckets.total(part, "key_bytes", math.inf)
            for part in parts
            if part["settles"]
        )
        return sum(sizes) <= BROADCAST_BYTES.of(self.spark)

    def _write(self, frames: dict[str, DataFrame], n_buckets: int = 1) -> dict:
        """Write DataFrames by kind as a new part that supersedes nothing; return its metadata."""
        folder = files.ScratchFolder(files.join(self.path, "parts"), "part")
        _staged_folders[folder.path] = folder
        part = {"name": folder.path.rpartition("/")[2], "settles": []}
        write_options = {"compression": self.compression} if self.compression else {}
        for kind, rows in frames.items():
            part[kind], partition_columns = rows.schema.jsonValue(), []
            if n_buckets > 1:
                rows = buckets.repartition_by_bucket(rows, self._unit, n_buckets)
                partition_columns = [buckets.BUCKET]
            if self.limits and kind == "rows":
                rows = with_batch_numbers(rows, self.limits)
                partition_columns = [*partition_columns, "batch"]
            rows.write.options(**write_options).partitionBy(partition_columns).parquet(
                self._folder(part, kind)
            )
        sizes = files.list_file_sizes(folder.path)
        if n_buckets > 1:
            return part | {"n_buckets": n_buckets, "buckets": buckets.listed(sizes)}
        return part | {"bytes": sum(sizes.values())}

    def _measured(self, part: dict) -> dict:
        """Return the part with ``key_bytes``, the broadcast size of the keys it supersedes."""
        sizes = self._key_bytes(self._settled_by([part]), part.get("n_buckets", 1))
        if "buckets" not in part:
            return part | {"key_bytes": sum(sizes.values())}
        bucket_stats = {
            n: entry | {"key_bytes": sizes.get(n, 0)}
            for n, entry in part["buckets"].items()
        }
        return part | {"buckets": bucket_stats}

    def _key_bytes(self, unit_keys: DataFrame, n_buckets: int) -> dict[str, int]:
        """Estimate the broadcast size of the unit keys for each bucket they hash to."""
        size_sql = f"octet_length(string(struct({', '.join(self._unit)}))) + {_KEY_OVERHEAD_BYTES}L"
        group_columns = aliased_columns(
            _bucket=f"string({buckets.bucket_id_sql(self._unit, n_buckets)})"
        )
        return dict(
            unit_keys.groupBy(*group_columns)
            .agg(*aliased_columns(_size=f"sum({size_sql})"))
            .collect()
        )

    def _distinct(self, unit_keys: DataFrame) -> DataFrame:
        return unit_keys.select(*self._unit).dropna().distinct()

    def _content_of(self, parts: list[dict]) -> dict[str, DataFrame]:
        ledger = self._ledger_of(parts)
        return {"rows": self._rows_of(parts)} | (
            {} if ledger is None else {"ledger": ledger}
        )

    def _rows_of(self, parts: list[dict], where: str | None = None) -> DataFrame:
        layers = _group_parts_into_layers(parts)
        frames = [
            self._load(layer, "rows", index) for index, layer in enumerate(layers)
        ]
        if where:
            merged_schema_df = _union_by_name(reversed(frames)).limit(0)
            frames = [
                _union_by_name([merged_schema_df, frame]).filter(where)
                for frame in frames
            ]
        deltas = [part for (part,) in layers[1:]]
        if self._keys_fit(deltas):
            return self._without_superseded(frames, deltas)
        bucketed = [part for part in deltas if "buckets" in part]
        for index in range(len(bucketed)):
            later_deltas = [
                (self._folder(part, "keys"), part) for part in bucketed[index:]
            ]
            frames[index] = buckets.drop_superseded_rows(
                frames[index], self._unit, later_deltas
            )
        anti_join_deltas = [
            part | {"settles": []} if "buckets" in part else part for part in deltas
        ]
        return self._without_superseded(frames, anti_join_deltas)

    def _ledger_of(self, parts: list[dict]) -> DataFrame | None:
        layers = _group_parts_into_layers([part for part in parts if "ledger" in part])
        frames = [
            self._load(layer, "ledger", index) for index, layer in enumerate(layers)
        ]
        deltas = [part | {"settles": ["ledger"]} for (part,) in layers[1:]]
        return self._without_superseded(frames, deltas) if frames else None

    def _without_superseded(
        self, frames: list[DataFrame], changes: list[dict]
    ) -> DataFrame:
        """Union the base layer with its deltas, dropping rows superseded by a later delta."""
        if any(part["settles"] for part in changes):
            superseded_keys = self._settled_by(changes)
            superseded_keys = (
                superseded_keys.hint("broadcast")
                if self._keys_fit(changes)
                else superseded_keys
            )
            frames = [
                self._unless(
                    _union_by_name(frames[:-1]), superseded_keys, "_part", "<"
                ),
                frames[-1],
            ]
        return _union_by_name(reversed(frames)).drop("_part")

    def _settled_by(self, changes: list[dict]) -> DataFrame:
        return _union_by_name(
            self._load([part], kind, index).select(*self._unit, "_part")
            for index, part in enumerate(changes, 1)
            for kind in part["settles"]
        )

    def _unless(
        self, rows: DataFrame, others: DataFrame, version: str, operator: str
    ) -> DataFrame:
        """Anti-join with ``others`` on the unit key, comparing ``version`` with ``operator``."""
        key_aliases = [f"{column} AS _other_{column}" for column in self._unit]
        others = others.selectExpr(*key_aliases, f"{version} AS _other_version")
        conditions = [f"{column} = _other_{column}" for column in self._unit]
        conditions.append(f"{version} {operator} _other_version")
        return rows.join(others, F.expr(" AND ".join(conditions)), "left_anti")

    @property
    def _unit(self) -> Sequence[str]:
        return self.unit or self.key

    def _checked(self, part: dict) -> dict:
        key_counts = self._load([part], "rows", 0).groupBy(*self.key).count()
        is_invalid_sql = " OR ".join(
            ["count > 1", *(f"{column} IS NULL" for column in self.key)]
        )
        invalid_key = key_counts.filter(is_invalid_sql).drop("count").first()
        if invalid_key is not None:
            raise InvalidKeyError(
                f"a write to {self.path} has a repeated or null key: {invalid_key}"
            )
        return part

    def _load(self, parts: list[dict], kind: str, number: int) -> DataFrame:
        """Read the parts with one scan per distinct schema."""
        folders_by_schema = defaultdict(list)
        for part in parts:
            folders_by_schema[json.dumps(part[kind])] += buckets.list_live_folders(
                self._folder(part), part, kind
            )
        scans = (
            self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(
                *paths, recursiveFileLookup=True
            )
            for schema, paths in folders_by_schema.items()
        )
        return _union_by_name(scans).withColumn("_part", F.lit(number))

    def _folder(self, part: dict, *subfolders: str) -> str:
        return files.join(self.path, "parts", part["name"], *subfolders)

    def _parts(self) -> list[dict]:
        return self.versions.parts(self.versions.newest())

    def _existing_parts(self, version: int | None = None) -> list[dict]:
        if not (latest_version := self.versions.newest()):
            raise FileNotFoundError(f"there is no table at {self.path}")
        if version is not None and not 1 <= version <= latest_version:
            raise FileNotFoundError(
                f"the table at {self.path} has no version {version}"
            )
        return self.versions.parts(version or latest_version)

    def _publish(
        self, parts: list[dict], changes: list[dict] | None, after: int
    ) -> None:
        """Publish a version with its ``changes`` since ``after``, or ``None`` for a full load."""
        metadata = {"key": list(self.key), "unit": list(self._unit), "changes": changes}
        self.versions.publish(parts, metadata, after)
        self._adopt(parts)

    def _adopt(self, parts: list[dict]) -> None:
        """Mark the parts' staged folders as committed."""
        for folder in map(self._folder, parts):
            if folder in _staged_folders:
                _committed_folders[folder] = _staged_folders.pop(folder)


def _group_parts_into_layers(parts: list[dict]) -> list[list[dict]]:
    """Return one layer of base parts (or the first part, if none), then one layer per delta."""
    n_base_parts = max(1, sum(not part["settles"] for part in parts))
    return (
        [parts[:n_base_parts], *([part] for part in parts[n_base_parts:])]
        if parts
        else []
    )


def _union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


@dataclass(frozen=True)
class TableFolder:
    """A sink that stores each index as a table keyed by ``id``, with one file per batch.

    For an index that will be looked up by id or heavily updated, set ``least_buckets`` to about one
    bucket per gigabyte. Bucketing costs one shuffle of the documents.
    """

    spark: SparkSession
    folder: str
    least_buckets: int = 1

    def expecting(self, index_bytes: int) -> "TableFolder":
        """Return a copy with enough buckets for an index of roughly this stored size."""
        required_buckets = math.ceil(index_bytes / BUCKET_BYTES.of(self.spark))
        return TableFolder(
            self.spark, self.folder, max(self.least_buckets, required_buckets)
        )

    def table(self, index_name: str, limits: BatchLimits | None = None) -> KeyedTable:
        path = files.join(self.folder, index_name)
        table_options = {
            "least_buckets": self.least_buckets,
            "compression": INDEX_COMPRESSION,
        }
        return KeyedTable(self.spark, path, ["id"], limits=limits, **table_options)

    def require_absent(self, index_name: str) -> None:
        self.table(index_name).require_absent()

    def create(
        self, index_name: str, documents: DataFrame, limits: BatchLimits | None = None
    ) -> None:
        self.table(index_name, limits or FILE_LIMITS).create(documents)
