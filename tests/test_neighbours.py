"""Adjacent cubes are paired without replicating each cube to all of its neighbours."""

import random
from itertools import combinations_with_replacement, product

from specimill.operators.proximity import _pair_neighbouring_cubes
from tests.shuffles import create_large_scale_session


def shuffled_rows(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(node.plan())
    row_count = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = map(node.children().apply, range(node.children().size()))
    return row_count + sum(map(shuffled_rows, children))


def test_emits_each_adjacent_pair_once_with_low_replication(spark):
    coords = sorted(random.Random(5).sample(list(product(range(-9, 9), repeat=3)), 600))
    cubes_df = create_large_scale_session(spark).createDataFrame(
        [(1, coord, 0) for coord in coords],
        "topic int, cube struct<x: bigint, y: bigint, z: bigint>, summary int",
    )
    pairs_df = _pair_neighbouring_cubes(cubes_df)
    assert sorted(
        (tuple(row.cube_a), tuple(row.cube_b)) for row in pairs_df.collect()
    ) == [
        (a, b)
        for a, b in combinations_with_replacement(coords, 2)
        if all(abs(a_i - b_i) <= 1 for a_i, b_i in zip(a, b))
    ]
    assert (
        2
        <= shuffled_rows(pairs_df._jdf.queryExecution().executedPlan()) / len(coords)
        < 4
    )
