import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from specimill.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    write_corpus,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def groups(nodes, edges) -> dict:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_query_matches_brute_force(spark, sample_texts, tmp_path):
    near_duplicates = [
        (5000 + n, f"{generate_text(1, 600)} {generate_text(n, n % 7)}".upper())
        for n in range(60)
    ]
    rows = [
        *sample_texts,
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (6000, "Two words"),
        (6001, "two\n\nWORDS "),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = groups(fingerprints, find_near_duplicate_pairs(set(fingerprints), 4))
    fingerprints_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                n
                for n, other in fingerprints_with_ids
                if other in components[fingerprint]
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 10
    assert to_multiset(
        queries.simhash_groups(spark, write_corpus(tmp_path, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("max_distance", "cell_bytes", "tile_size"),
    [(4, 0, 2048), (4, 1, 8), (4, 2, 6), (4, 3, 2048), (7, 2, 100), (1, 6, 4)],
)
def test_connected_components_match_brute_force_regardless_of_bucketing(
    spark, max_distance, cell_bytes, tile_size
):
    rng = random.Random(cell_bytes)
    fingerprints = set()
    for chain_length in [2] * 150 + [60]:
        fingerprint = rng.getrandbits(64)
        for _ in range(chain_length):
            fingerprints.add(fingerprint)
            for byte in rng.sample(
                range(8), rng.choice([max_distance] * 3 + [8, 5, 1])
            ):
                fingerprint ^= 1 << 8 * byte + rng.randrange(
                    8 if chain_length == 2 else 2
                )
    signed_fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints}))
    edges = simhash.link_fingerprints(df, max_distance, cell_bytes, tile_size).collect()
    actual = groups(fingerprints, [(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (1, generate_text(1, 2000)),
        (2, generate_text(1, 2000) + " more"),
        (3, generate_text(3, 50)),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = simhash.drop_near_duplicates(create_corpus_df(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        {row for row in rows if row[0] not in (2, 9002, 9003, None)}
    )


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.link_fingerprints(spark.range(1).toDF("fingerprint"), 8, 1)
