"""Check generic operators against brute-force results, exercising their hot-key code paths."""

import json
import math
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from specimill.operators import feed
from specimill.operators.cogroup import (
    cogroup_by_id,
    cogroup_with_counts,
    key_by_id,
    merge_with_defaults,
)
from specimill.operators.components import single_graph_components, connected_components
from specimill.operators.feed import InvalidDocumentError, with_document_id
from specimill.operators.identity import unique_ids
from specimill.operators.ordered import OrderedGroups
from specimill.operators.proximity import cluster_sites
from specimill.operators.similar_text import find_similar_texts
from tests.compare import assert_same_rows, group_rows, collect_rows


def create_df(spark, columns: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def partition(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def get_group_members(
    rows: list[dict], group_col: str, member_col: str
) -> set[frozenset]:
    return {
        frozenset(row[member_col] for row in group)
        for group in group_rows(rows, group_col).values()
    }


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[j] + 1,
                    prev[j + 1] + 1,
                    prev[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_sliced_windows_match_unsliced_windows(strained):
    df = strained.range(3000).selectExpr(
        "if(id % 4 = 0, id % 7, NULL) AS k",
        "xxhash64(id) AS place",
        "nullif(id % 5, 0) AS value",
    )

    def apply_windows(groups: OrderedGroups) -> list[dict]:
        summed_df = groups.running_sums(df, ["place"], so_far="coalesce(value, 0)")
        lagged_df = groups.with_previous(summed_df, ["place"], before="value")
        return collect_rows(groups.with_next(lagged_df, ["place"], after="value"))

    measured_groups = OrderedGroups.measured_on(df, ["k"])
    assert measured_groups.sliced
    assert_same_rows(
        apply_windows(measured_groups),
        apply_windows(OrderedGroups(("k",), sliced=False)),
    )


def test_duplicates_in_hot_group_are_numbered_without_gaps(strained):
    duplicates_df = strained.range(3000).selectExpr("'hot' AS k", "'same' AS place")
    numbered_df = OrderedGroups(("k",), sliced=True).running_sums(
        duplicates_df, ["place"], number="1"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 3001))


def test_connected_components_on_long_path_star_and_small_graphs(strained):
    rows = [(1, n, n + 1) for n in range(90) if n != 40] + [
        (2, 200, 201 + n) for n in range(60)
    ]
    rows += [(3, 300, 301), (3, 301, 300), (3, 302, 303)]
    actual = collect_rows(connected_components(create_df(strained, "graph a b", rows)))
    edges = [row[1:] for row in rows]
    assert get_group_members(actual, "component", "node") == partition(
        {n for edge in edges for n in edge}, edges
    )


def test_dense_site_clustering_matches_brute_force(spark):
    rng = Random(4)
    # Dense patches just inside and outside the distance threshold, some with a single source.
    patches = [
        (0, [1]),
        (0.0105, [2]),
        (0.0225, [1, 2, 3]),
        (0.033, [3]),
        (0.05, [1]),
        (0.055, [1]),
    ]
    points = [
        (rng.choice(sources), rng.random() / 500, longitude + rng.random() / 500)
        for longitude, sources in patches
        for _ in range(70)
    ]
    sites_df = create_df(
        spark,
        "no topic source latitude longitude",
        [(n, 0, *p) for n, p in enumerate(points)],
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(points), 2)
        if left[0] != right[0]
        and math.radians(math.dist(left[1:], right[1:])) * 6371 <= 1
    ]
    expected = partition(range(len(points)), edges)
    assert (
        get_group_members(collect_rows(cluster_sites(sites_df, 1.0)), "cluster", "no")
        == expected
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_finds_all_text_pairs_within_edit_distance(spark, limit):
    rng = Random(limit)
    texts = sorted(
        {"".join(rng.choices("aé", k=rng.randrange(13))) for _ in range(150)}
    )
    df = create_df(spark, "text", [(text,) for text in texts])
    distances = ((a, b, edit_distance(a, b)) for a, b in product(texts, texts))
    expected = [pair for pair in distances if pair[2] <= limit]
    assert sorted(map(tuple, find_similar_texts(df, df, limit).collect())) == expected


def test_deduplication_ignores_term_order_but_not_term_names(spark):
    maps = """('1', map('a', 'x', 'b', 'y')), ('1', map('b', 'y', 'a', 'x')),
        ('2', map('a', 'x')), ('2', map('b', 'x'))"""
    structs = (
        "('1', ('x', NULL)), ('1', ('x', '')), ('2', ('x', NULL)), ('2', (NULL, 'x'))"
    )
    for values in (maps, structs):
        deduped_df = unique_ids(
            spark.sql(f"VALUES {values} AS t(id, terms)"), content=["terms"]
        )
        assert [(row.id, row.copies) for row in deduped_df.collect()] == [("1", 2)]


def test_keep_one_policy_does_not_depend_on_row_order(spark):
    rows = [(str(i % 5), f"content {i}") for i in range(40)]
    results = [
        collect_rows(
            unique_ids(create_df(spark, "id x", ordered_rows), "keep_one", ["x"])
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(*results)


def test_merge_fails_on_multiple_values_per_id(spark):
    df = create_df(spark, "id x", [("1", 1), ("1", 2)])
    with pytest.raises(PySparkException, match="several values for id 1"):
        merge_with_defaults(key_by_id(df, "facet", ["x"])).select("id").collect()


def test_strict_mode_rejects_document_without_id(spark):
    documents_df = create_df(spark, "doc", [('{"id": 7}',), ("{}",)])
    assert (
        with_document_id(documents_df.filter("doc != '{}'"), strict=True).first().doc_id
        == "7"
    )
    with pytest.raises(InvalidDocumentError):
        with_document_id(documents_df, strict=True)


def test_single_graph_components_merges_all_connected_nodes(spark):
    edges = [(n, n + 1) for n in range(60) if n != 40] + [(100, 101), (101, 100)]
    actual = collect_rows(single_graph_components(create_df(spark, "a b", edges)))
    nodes = {node for edge in edges for node in edge}
    assert get_group_members(actual, "component", "node") == partition(nodes, edges)


def test_hot_id_collects_value_counts_instead_of_rows(spark):
    df = spark.range(300_000).selectExpr("'unknown' AS id", "nullif(id % 3, 0) AS x")
    (row,) = cogroup_with_counts(key_by_id(df, "input", ["x"])).collect()
    assert {v.value.x: v.copies for v in row.input} == dict.fromkeys(
        [None, 1, 2], 100_000
    )


def test_cogroup_shuffles_non_hot_ids_once_and_preserves_values(
    spark, strained, capsys
):
    id_expr = "if(id < 60, 'unknown', string(id % 30)) AS id"
    for session, expected_shuffles in ((spark, 1), (strained, 2)):
        df = session.range(120).selectExpr(id_expr, "(29.5D - id % 60) * 0 AS x")
        grouped_df = cogroup_by_id(key_by_id(df, "bare", ["x"]), key_by_id(df, "x"))
        grouped_df.explain()
        assert (
            capsys.readouterr().out.count("Exchange hashpartitioning")
            == expected_shuffles
        )
        combined_rows = grouped_df.selectExpr("id", "concat(x, bare.x)").collect()
        actual = {id: sorted(map(str, values)) for id, values in combined_rows}
        assert actual.pop("unknown") == ["-0.0"] * 60 + ["0.0"] * 60
        assert actual == dict.fromkeys(map(str, range(30)), ["-0.0"] * 2 + ["0.0"] * 2)


def test_skips_hot_id_detection_for_small_files(
    spark, strained, tmp_path, monkeypatch, capsys
):
    path = str(tmp_path / "a folder+100%")
    id_expr = "if(id < 600, 'unknown', string(id)) AS id"
    spark.range(0, 1800, 1, 4).selectExpr(id_expr, "id % 7 AS x").write.parquet(path)
    split_df = cogroup_by_id(key_by_id(strained.read.parquet(path), "x"))
    split_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2

    def fail_if_called(rows, keys):
        raise LookupError

    monkeypatch.setattr("specimill.operators.cogroup.likely_hot_groups", fail_if_called)
    parquet_input = key_by_id(spark.read.parquet(path), "x")
    actual, expected = (
        dict(grouped_df.selectExpr("id", "sort_array(x)").collect())
        for grouped_df in (cogroup_by_id(parquet_input), split_df)
    )
    assert actual == expected and len(actual["unknown"]) == 600
    with pytest.raises(LookupError):
        cogroup_by_id(
            parquet_input, key_by_id(spark.range(9).selectExpr(id_expr, "1 AS y"), "y")
        )


def test_deeply_nested_documents_are_parsed_and_profiled(spark):
    nested = '{"a":' + "[" * 50_000 + '{"b": 1.5}' + "]" * 50_000 + ', "id": "deep"}'
    documents_df = create_df(
        spark, "feed_key doc", [(1, nested), (2, nested.replace("]", "", 1))]
    )
    statuses = with_document_id(documents_df).sort("feed_key").collect()
    assert [(row.status, row.doc_id) for row in statuses] == [
        ("OK", "deep"),
        ("MALFORMED", None),
    ]
    fields = sorted(row[:2] for row in feed.profile_field_types(documents_df).collect())
    assert fields == [("a", "object"), ("a.b", "float"), ("id", "string")]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"{}[],: 1", '"a"', '{"a":', "[1,", "null", "[]"]), max_size=7
    )
)
def test_iterative_json_decoder_matches_stdlib(tokens):
    def try_decode(decode):
        try:
            return decode("".join(tokens))
        except ValueError:
            return "malformed"

    decoder = json.JSONDecoder()
    assert try_decode(
        lambda t: feed._decode_without_recursion(t, decoder)
    ) == try_decode(decoder.decode)
