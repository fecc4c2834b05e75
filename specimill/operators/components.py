"""Connected components of many independent graphs, any of which may be very large."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from specimill.functions.sql import aliased_columns
from specimill.runtime.sizing import find_hot_keys
from specimill.runtime.tasks import map_rows
from specimill.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges(graph, a, b)`` (all bigint columns).

    Node ids must be unique across graphs, and each component is labelled with one of its node ids.
    ``graph`` is only a partition key to co-locate edges, so it can be a hash. While any graph is
    too large for one task, each node is merged into a pseudo-random neighbour, which contracts the
    graph by a constant factor.
    """
    edges, merges = _contract_graph(
        edges, until=lambda remaining: find_hot_keys(remaining, ["graph"]).isEmpty()
    )
    by_graph = edges.repartition("graph").sortWithinPartitions("graph")
    return _propagate_labels(
        map_rows(by_graph, _label_components, "node bigint, component bigint"), merges
    )


def single_graph_components(edges: DataFrame) -> DataFrame:
    """Find the components of ``edges(a, b)`` by full contraction; no task holds the whole graph."""
    edges, merges = _contract_graph(
        edges.selectExpr("0L AS graph", "a", "b"), lambda remaining: remaining.isEmpty()
    )
    last_merge = merges.pop() if merges else edges.select("a", "b")
    return _propagate_labels(last_merge.toDF("node", "component"), merges)


def _contract_graph(
    edges: DataFrame, until: Callable[[DataFrame], bool]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the edges left after contraction and each iteration's ``(node, target)`` mapping."""
    edges, merges = materialize(edges, "edges"), []
    while not until(edges):
        merges.append(materialize(_select_merge_targets(edges, len(merges)), "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
    return edges, merges


def _propagate_labels(labels: DataFrame, merges: list[DataFrame]) -> DataFrame:
    for merge_targets in reversed(merges):
        labels = merge_targets.join(
            labels.toDF("target", "component"), "target", "left"
        )
        labels = labels.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_node = f"if(xxhash64(a, {iteration}) < xxhash64(b, {iteration}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    return candidates.groupBy("node").agg(
        *aliased_columns(target=f"min_by(offer, xxhash64(offer, {iteration}))")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    remapped = edges.join(merge_targets.toDF("a", "new_a"), "a").join(
        merge_targets.toDF("b", "new_b"), "b"
    )
    endpoints = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return remapped.filter("new_a != new_b").selectExpr("graph", *endpoints).distinct()


def _label_components(edges: Iterator[dict]) -> Iterator[dict]:
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for _, graph_edges in groupby(edges, itemgetter("graph")):
        parents.clear()
        for edge in graph_edges:
            parents[find_root(edge["a"])] = find_root(edge["b"])
        yield from ({"node": node, "component": find_root(node)} for node in parents)
