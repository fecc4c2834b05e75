"""Embedding near-duplicate detection: p-stable LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated first. The rest are hashed into buckets, a few hash tables per
shuffle to limit the number of copies on disk, and each pair is counted only in the first table
where it collides. Tasks emit per-vector link counts and a spanning forest, never the pairs.

A bucket too large for one task is split into tiles without losing any pairs. A dense cluster (the
``crowd`` column) has so many near-duplicates that even tiling would be too slow, so comparisons
within it are skipped: its members lie within half the threshold angle of one centre, which
guarantees that every pair is linked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import rebatch_by_group
from specimill.llm.projections import (
    VECTOR_SCALE,
    HashTables,
    l2_norms,
    quantize_vectors,
)
from specimill.llm.texts import to_byte_buffer, from_byte_buffer
from specimill.operators.components import single_graph_components
from specimill.runtime.tasks import group_batches_by_key
from specimill.runtime.workspace import (
    materialize,
    materialize_with_count,
    scratch,
    new_work_path,
)

# array_contains returns null, not false, when the array has a null element and no NaN.
_IS_VALID_EMBEDDING = """NOT array_contains(embedding, float('NaN'))
    AND greatest(array_max(embedding), -array_min(embedding)) NOT IN (0, double('inf'))"""
_CONTENT_HASH = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"

_BUCKETED_SCHEMA = """table int, bucket bigint, crowd int,
    dimension int, node bigint, copies bigint, vector binary"""
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"

_NO_CLUSTER = 0
# Approximate sample size for dense cluster detection, and the minimum sampled members per cluster.
_CLUSTER_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SAMPLES = 4
# Number of vectors compared with their candidates in one matrix multiplication.
_CHUNK_ROWS = 128


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    bucket_size: int = 2048,
    tables_per_shuffle: int = 3,
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` per row of ``vectors(vec_id, embedding)``.

    Rows are linked only if their double-precision cosine similarity is at least ``min_cosine``. A
    pair exactly at the threshold is found with probability ``recall`` regardless of input size,
    closer pairs with higher probability, and identical vectors always. ``component_id`` is the
    smallest id in the row's connected component, and rows with that id are marked ``kept``.
    ``bucket_size`` is the number of unrelated vectors each vector is compared with per hash table;
    a tile holds four times that many.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. A duplicate row counts as another copy of its vector.
    ``component_id`` is null only if the component has no non-null id. Other columns are dropped,
    and empty input produces empty output.
    """
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    cast_expr = f"CAST(embedding AS ARRAY<{'FLOAT' if is_float32 else 'DOUBLE'}>)"
    df = vectors.select(*aliased_columns(vec_id="bigint(vec_id)", embedding=cast_expr))
    df = with_columns(df, content=f"if({_IS_VALID_EMBEDDING}, {_CONTENT_HASH}, NULL)")

    with scratch(vectors.sparkSession) as persist_result:
        deduplicated = df.filter("content IS NOT NULL").groupBy("content")
        deduplicated = deduplicated.agg(
            *aliased_columns(
                vector="first(embedding)", copies="count(*)", id="min(vec_id)"
            )
        )
        distinct, count = materialize_with_count(
            with_columns(deduplicated, node="monotonically_increasing_id()")
        )
        tile_size = 4 * bucket_size
        search = _SearchContext(
            HashTables.tuned(count, min_cosine, recall, bucket_size),
            _find_dense_cluster_centres(distinct, count, min_cosine, tile_size),
            min_cosine,
            np.dtype(np.float32 if is_float32 else np.float64),
        )
        groups = _find_duplicate_groups(
            distinct,
            _build_similarity_links(distinct, search, tile_size, tables_per_shuffle),
        )
        result = df.select("vec_id", "content").join(
            materialize(groups), "content", "left"
        )
        result = result.select(
            "vec_id",
            *aliased_columns(
                n_links="coalesce(links, 0)", component_id="coalesce(leader, vec_id)"
            ),
        )
        return persist_result(
            with_columns(result, kept="vec_id <=> component_id"), "vector-groups"
        )


@dataclass(frozen=True)
class _SearchContext:
    """Search state sent to tasks. ``centres`` maps each dimension to quantized cluster centres."""

    hashing: HashTables
    centres: dict[int, np.ndarray]
    min_cosine: float
    dtype: np.dtype

    def route(
        self, batches: Iterator[pa.RecordBatch], tables: range
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector once per hash table, with its bucket and dense cluster id."""
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch):
                quantized = quantize_vectors(_rescale_vectors(vectors))
                offsets = np.arange(len(rows) + 1) * vectors[0].nbytes
                shared_columns = {
                    "crowd": self._crowds(quantized),
                    "dimension": np.full(len(rows), vectors.shape[1], np.int32),
                    "node": rows["node"],
                    "copies": rows["copies"],
                    "vector": from_byte_buffer(
                        vectors.ravel().view(np.uint8), offsets, pa.binary()
                    ),
                }
                for table in tables:
                    table_ids = np.full(len(rows), table, np.int32)
                    buckets = self.hashing.buckets(quantized, range(table, table + 1))[
                        0
                    ]
                    yield pa.record_batch(
                        {"table": table_ids, "bucket": buckets} | shared_columns
                    )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial vector counts by bucket and dense cluster (or none) for all hash tables."""
        for bucketed in self.route(batches, range(self.hashing.tables)):
            by_bucket = pa.table(bucketed).group_by(
                ["bucket", "crowd"], use_threads=False
            )
            yield from by_bucket.aggregate([([], "count_all")]).to_batches()

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the new link count and component root of each linked vector in sorted tiles."""
        for (table, dimension), group_batches in group_batches_by_key(
            batches, "table", "dimension"
        ):
            for rows in rebatch_by_group(group_batches, "tile"):
                vectors = (
                    to_byte_buffer(rows["vector"])[0]
                    .view(self.dtype)
                    .reshape(-1, dimension)
                )
                nodes = rows["node"].to_numpy()
                copies = rows["copies"].to_numpy()
                link_counts = np.zeros(len(rows), np.int64)
                roots = np.arange(len(rows))
                for a, b in self._new_links(rows, _rescale_vectors(vectors), table):
                    np.add.at(link_counts, a, copies[b])
                    np.add.at(link_counts, b, copies[a])
                    roots = arrays.union_components(roots, a, b)
                result = pa.record_batch(
                    {"node": nodes, "root": nodes[roots], "links": link_counts}
                )
                yield result.filter(link_counts > 0)

    def _crowds(self, quantized: np.ndarray) -> np.ndarray:
        """Assign each vector the 1-based id of the first centre within half the threshold angle."""
        dimension = quantized.shape[1]
        if dimension not in self.centres:
            return np.full(len(quantized), _NO_CLUSTER, np.int32)
        rounding_margin = 2 * math.sqrt(dimension) / VECTOR_SCALE
        half_angle_cosine = math.sqrt((1 + self.min_cosine) / 2) + rounding_margin
        in_cluster = (
            quantized @ self.centres[dimension].T >= half_angle_cosine * VECTOR_SCALE**2
        )
        return np.where(
            in_cluster.any(axis=1), in_cluster.argmax(axis=1) + 1, _NO_CLUSTER
        ).astype(np.int32)

    def _new_links(
        self, rows: pa.RecordBatch, vectors: np.ndarray, table: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's linked pairs that share no dense cluster and no earlier table's bucket."""
        norms = l2_norms(vectors)
        cluster_ids = rows["crowd"].to_numpy()
        unit_vectors = (vectors / norms[:, None]).astype(np.float32)
        # The float32 prefilter only rejects pairs that miss by more than its rounding error.
        prefilter_cosine = (
            self.min_cosine - (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        )
        for a, b in _find_similar_pairs(
            unit_vectors, *_candidate_ranges(rows), prefilter_cosine
        ):
            no_shared_cluster = (cluster_ids[a] != cluster_ids[b]) | (
                cluster_ids[a] == _NO_CLUSTER
            )
            a, b = self._not_met_before(
                vectors, a[no_shared_cluster], b[no_shared_cluster], table
            )
            unique_a, inverse_a = np.unique(a, return_inverse=True)
            unique_b, inverse_b = np.unique(b, return_inverse=True)
            dot_products = (vectors[unique_a] @ vectors[unique_b].T)[
                inverse_a, inverse_b
            ]
            is_linked = dot_products / (norms[a] * norms[b]) >= self.min_cosine
            yield a[is_linked], b[is_linked]

    def _not_met_before(
        self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = np.zeros(len(vectors), bool)
        is_candidate[a] = is_candidate[b] = True
        bucket_by_row = np.empty(len(vectors), np.int64)
        for buckets in self.hashing.buckets(
            quantize_vectors(vectors[is_candidate]), range(table)
        ):
            bucket_by_row[is_candidate] = buckets
            no_collision = bucket_by_row[a] != bucket_by_row[b]
            a, b = a[no_collision], b[no_collision]
            if not len(a):
                break
        return a, b


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, yielding each group with its vectors as a matrix."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        group = batch.filter(dimensions == dimension)
        yield group, group["vector"].flatten().to_numpy().reshape(-1, dimension)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to keep its squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors.astype(np.float64), -exponents[:, None])


def _candidate_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's candidate range: the rest of its part, or the next part in its tile."""
    tile_ids = rows["tile"].to_numpy()
    part_ids = rows["part"].to_numpy()
    tile_offsets = arrays.run_offsets(tile_ids)
    part_offsets = arrays.run_offsets(tile_ids, part_ids)
    part_ends = np.repeat(part_offsets[1:], np.diff(part_offsets))
    starts = np.where(
        part_ids == rows["other"].to_numpy(), np.arange(1, len(rows) + 1), part_ends
    )
    return starts, np.repeat(tile_offsets[1:], np.diff(tile_offsets))


def _find_similar_pairs(
    unit_vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, candidate) index pairs whose cosine similarity is at least ``min_cosine``."""
    query_rows = np.flatnonzero(starts < ends)
    for offset in range(0, len(query_rows), _CHUNK_ROWS):
        chunk = query_rows[offset : offset + _CHUNK_ROWS]
        start, end = starts[chunk[0]], ends[chunk[-1]]
        matches = np.flatnonzero(
            unit_vectors[chunk] @ unit_vectors[start:end].T >= np.float32(min_cosine)
        )
        row, column = np.divmod(matches, end - start)
        a, b = chunk[row], start + column
        if (in_range := (starts[a] <= b) & (b < ends[a])).any():
            yield a[in_range], b[in_range]


def _find_dense_cluster_centres(
    distinct: DataFrame, count: int, min_cosine: float, tile_size: int
) -> dict[int, np.ndarray]:
    """Find the centres of near-duplicate clusters estimated from a sample to exceed a tile.

    The sample size bounds the number of clusters. Missed clusters fall back to tiled comparison.
    """
    if count <= tile_size:
        return {}
    sample = distinct.filter(f"pmod(content.low, {count}) < {_CLUSTER_SAMPLE_SIZE}")
    sample = (
        sample.select("content.low", "vector").toArrow().sort_by("low").combine_chunks()
    )
    min_samples = max(_MIN_CLUSTER_SAMPLES, tile_size * len(sample) / count)
    centres = {}
    for _, vectors in _group_by_dimension(sample.to_batches()[0]):
        unit_vectors = (
            quantize_vectors(_rescale_vectors(vectors)) / VECTOR_SCALE
        ).astype(np.float32)
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        means = []
        while (neighbour_counts := adjacency.sum(axis=1)).max() >= min_samples:
            members = adjacency[neighbour_counts.argmax()].copy()
            means.append(unit_vectors[members].mean(axis=0, dtype=np.float64))
            adjacency[members] = adjacency[:, members] = False
        if means:
            centres[vectors.shape[1]] = quantize_vectors(np.array(means))
    return centres


def _build_similarity_links(
    distinct: DataFrame, search: _SearchContext, tile_size: int, tables_per_shuffle: int
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count, and the ``root`` those links reach."""
    spark = distinct.sparkSession
    vectors = distinct.select("node", "copies", "vector")
    path = new_work_path(spark, "links")
    tables = range(search.hashing.tables)
    counts = vectors.mapInArrow(
        search.count, "bucket bigint, crowd int, count_all bigint"
    )
    large_buckets = materialize(
        _split_large_buckets(counts, tile_size), "large-buckets"
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for first_table in tables[::tables_per_shuffle]:
        route = partial(
            search.route, tables=tables[first_table : first_table + tables_per_shuffle]
        )
        tiles = _assign_tiles(
            vectors.mapInArrow(route, _BUCKETED_SCHEMA), large_buckets
        ).repartition(n_partitions, "tile")
        tiles = tiles.sortWithinPartitions("table", "dimension", "tile", "part")
        tiles.mapInArrow(search.link, _LINKS_SCHEMA).write.mode("append").parquet(path)
    if search.centres:
        members = vectors.mapInArrow(
            partial(search.route, tables=tables[:1]), _BUCKETED_SCHEMA
        )
        members = materialize(
            members.filter(f"crowd != {_NO_CLUSTER}").drop("vector"), "crowds"
        )
        clusters = members.groupBy("crowd").agg(
            *aliased_columns(root="min(node)", rows="sum(copies)")
        )
        cluster_links = members.join(clusters.hint("broadcast"), "crowd")
        cluster_links = cluster_links.selectExpr(
            "node", "root", "rows - copies AS links"
        )
        cluster_links.write.mode("append").parquet(path)
    return spark.read.schema(_LINKS_SCHEMA).parquet(path)


def _split_large_buckets(counts: DataFrame, tile_size: int) -> DataFrame:
    """Split oversized buckets by dense cluster into consecutively numbered half-tile parts."""
    sizes = counts.groupBy("bucket", "crowd").agg(
        *aliased_columns(size="sum(count_all)")
    )
    sizes = with_columns(sizes, parts=f"ceil(size / {tile_size // 2})")
    sizes = with_columns(
        sizes,
        first_part="sum(parts) OVER (PARTITION BY bucket ORDER BY crowd) - parts",
        all_parts="sum(parts) OVER (PARTITION BY bucket)",
        size="sum(size) OVER (PARTITION BY bucket)",
    )
    return sizes.filter(f"size > {tile_size}").drop("size")


def _assign_tiles(bucketed: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Replicate each vector to one tile per part of its bucket, skipping its own dense cluster."""
    df = with_columns(
        bucketed.join(large_buckets, ["bucket", "crowd"], "left"),
        part="coalesce(first_part + pmod(xxhash64(node), parts), 0)",
        spared=f"if(crowd = {_NO_CLUSTER}, 0, coalesce(parts, 0))",
    )
    df = with_columns(df, to_meet="coalesce(all_parts, 1) - spared").filter(
        "to_meet > 0"
    )
    df = with_columns(df, other="explode(sequence(0, to_meet - 1))")
    df = with_columns(df, other="if(other >= first_part, other + spared, other)")
    tile_key = aliased_columns(
        tile="xxhash64(bucket, least(part, other), greatest(part, other))"
    )
    passthrough_columns = (
        "table",
        "dimension",
        "part",
        "other",
        "crowd",
        "node",
        "copies",
        "vector",
    )
    return df.select(*tile_key, *passthrough_columns)


def _find_duplicate_groups(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return the per-row ``links`` count and group's minimum id (``leader``) by ``content``."""
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    link_counts = links.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    labelled = link_counts.join(single_graph_components(edges), "node")
    linked = materialize(labelled.join(distinct.select("node", "id"), "node"), "linked")
    canonical_ids = materialize(
        linked.groupBy("component").agg(*aliased_columns(leader="min(id)")), "leaders"
    )
    node_groups = linked.join(canonical_ids, "component").select(
        "node", "links", "leader"
    )
    return distinct.join(node_groups, "node", "left").select(
        "content",
        *aliased_columns(
            links="copies - 1 + coalesce(links, 0)", leader="coalesce(leader, id)"
        ),
    )
