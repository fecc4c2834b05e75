"""Hash bucketing for the parts of a large keyed table, with one folder per bucket.

Rows are bucketed by their unit key. A bucketed part lists its live ``buckets``, those the table
still reads from it. Each bucket has one base part, which supersedes nothing, followed by deltas,
each with the ``keys`` it supersedes. Compacting a bucket writes a new base and removes the bucket
from the metadata of all those parts.

The full set of changed keys may be far too large to broadcast. However, a bucket is compacted
before its own changed keys grow too large, so a task that scans it can load them and filter out
superseded rows locally.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns
from specimill.runtime import files
from specimill.runtime.tasks import map_arrays, group_batches_by_key

BUCKET, UNIT = "_bucket", "_unit"

# A bucket is compacted before its changed keys would need more memory than this in a reading task.
_MAX_KEY_BYTES = 128 << 20


def should_compact(delta_bytes: float, base_bytes: float) -> bool:
    """Return whether a delta is large enough that also rewriting the base adds little cost."""
    return 2 * delta_bytes >= base_bytes


def bucket_key_text(unit: Sequence[str]) -> str:
    """Build SQL that encodes a unit key as one string, identical for int and bigint values."""
    casts = [f"string({column})" for column in unit]
    return " || ".join(
        [*(f"length({cast}) || ':' || {cast}" for cast in casts[:-1]), casts[-1]]
    )


def bucket_id_sql(unit: Sequence[str], n_buckets: int) -> str:
    return f"pmod(xxhash64({bucket_key_text(unit)}), {n_buckets})"


def repartition_by_bucket(
    rows: DataFrame, unit: Sequence[str], n_buckets: int
) -> DataFrame:
    """Add a bucket id and repartition by it. Only skewed buckets are split across tasks."""
    rows = with_columns(rows, **{BUCKET: bucket_id_sql(unit, n_buckets)})
    return rows.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


def listed(file_sizes: Mapping[str, int]) -> dict[str, dict]:
    """Summarize a part's files by bucket: total ``bytes`` and the ``kinds`` of DataFrame stored."""
    bucket_stats = {}
    for path, size in file_sizes.items():
        if match := re.match(rf"(\w+)/{BUCKET}=([0-9]+)/", path):
            entry = bucket_stats.setdefault(match[2], {"bytes": 0, "kinds": []})
            entry["bytes"] += size
            entry["kinds"] = sorted({*entry["kinds"], match[1]})
    return bucket_stats


def total(part: dict, metric: str, unknown: float) -> float:
    """Return a part's metric, summed over any buckets. Missing values default to ``unknown``."""
    entries = part["buckets"].values() if "buckets" in part else [part]
    return sum(entry.get(metric, unknown) for entry in entries)


def list_live_folders(part_folder: str, part: dict, kind: str) -> list[str]:
    """List a part's folders of the given kind that the table still reads."""
    if "buckets" not in part:
        return [files.join(part_folder, kind)]
    return [
        files.join(part_folder, kind, f"{BUCKET}={n}")
        for n in _buckets_with_kind(part, kind)
    ]


def list_compacted_folders(part_folder: str, part: dict) -> list[str]:
    """List the folders of buckets that have been compacted since the part was written."""
    compacted_folders = []
    for kind in files.children(part_folder) if "buckets" in part else ():
        for name in files.children(files.join(part_folder, kind)):
            column, _, bucket_id = name.partition("=")
            if column == BUCKET and bucket_id not in part["buckets"]:
                compacted_folders.append(files.join(part_folder, kind, name))
    return compacted_folders


def find_buckets_to_compact(parts: Sequence[dict]) -> set[str]:
    """Find buckets whose deltas are large relative to the base or exceed the key size limit."""
    base_bytes = Counter()
    delta_bytes = Counter()
    key_bytes = Counter()
    for part in parts:
        for bucket_id, entry in part["buckets"].items():
            (delta_bytes if part["settles"] else base_bytes)[bucket_id] += entry[
                "bytes"
            ]
            key_bytes[bucket_id] += entry.get("key_bytes", 0)
    return {
        n
        for n, size in delta_bytes.items()
        if should_compact(size, base_bytes[n]) or key_bytes[n] > _MAX_KEY_BYTES
    }


def separated(
    parts: Sequence[dict], bucket_ids: set[str]
) -> tuple[list[dict], list[dict]]:
    """Split the parts' metadata into the given buckets and the remaining buckets."""

    def filter_parts(selected: bool) -> Iterator[dict]:
        for part in parts:
            if entries := {
                n: e
                for n, e in part["buckets"].items()
                if (n in bucket_ids) == selected
            }:
                yield part | {"buckets": entries}

    return list(filter_parts(True)), list(filter_parts(False))


def restrict_to_buckets(part: dict, bucket_ids: Container[str]) -> dict:
    """Prune a part to the given buckets. An unbucketed part may hold any key, so it stays whole."""
    if "buckets" not in part:
        return part
    return part | {
        "buckets": {n: entry for n, entry in part["buckets"].items() if n in bucket_ids}
    }


def drop_superseded_rows(
    rows: DataFrame, unit: Sequence[str], changes: Sequence[tuple[str, dict]]
) -> DataFrame:
    """Filter out scanned rows superseded by later parts, given as (keys folder, part) pairs.

    Only the unit keys are sent to Python, and nothing is shuffled or broadcast.
    """
    key_sources = [
        (folder, set(map(int, _buckets_with_kind(part, "keys"))))
        for folder, part in changes
    ]

    def load_superseded_keys(bucket: int) -> set[str]:
        keys = set()
        for keys_folder in (
            folder for folder, bucket_ids in key_sources if bucket in bucket_ids
        ):
            folder = files.join(keys_folder, f"{BUCKET}={bucket}")
            for name in files.children(folder):
                if name.startswith("part-"):
                    with files.open_input(files.join(folder, name)) as stream:
                        keys.update(
                            pq.ParquetFile(stream).read([UNIT])[UNIT].to_numpy()
                        )
        return keys

    def is_current(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task scans files sequentially, so it processes one bucket at a time.
        for (bucket,), batches in group_batches_by_key(
            map(pa.RecordBatch.from_struct_array, structs), "bucket"
        ):
            superseded_keys = load_superseded_keys(bucket)
            for batch in batches:
                keys = batch["unit"].to_numpy(zero_copy_only=False)
                yield pa.array([key not in superseded_keys for key in keys], pa.bool_())

    bucket_sql = bucket_id_sql(unit, changes[0][1]["n_buckets"])
    input_sql = f"struct({bucket_sql} AS bucket, {bucket_key_text(unit)} AS unit)"
    return rows.filter(map_arrays(input_sql, is_current, "boolean"))


def _buckets_with_kind(part: dict, kind: str) -> list[str]:
    return [
        bucket_id
        for bucket_id, entry in part["buckets"].items()
        if kind in entry["kinds"]
    ]
