"""Large indexes need no more shuffles or writes than small ones."""

import gzip
import re

import pyarrow.parquet as pq
import pytest

from specimill.facets.standard import taxon_facet
from specimill.facets.taxon import interpret_taxonomy
from specimill.queries.inputs import QueryInputs
from specimill.runtime.session import with_defaults
from specimill.runtime.settings import BROADCAST_BYTES, BUCKET_BYTES
from specimill.sinks.bulk import PayloadFolder, read_bulk
from specimill.sinks.table import KeyedTable, TableFolder


@pytest.fixture
def session(spark):
    """Return a session with 10 KB buckets and automatic broadcast joins disabled."""
    small_bucket_session = with_defaults(spark.newSession())
    small_bucket_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    small_bucket_session.conf.set(BUCKET_BYTES.key, 10_000)
    return small_bucket_session


@pytest.fixture
def many_names(session, odd_dir):
    """Return inputs whose names exceed the broadcast threshold, and their broadcast taxonomy."""
    data = QueryInputs(session, str(odd_dir))
    taxonomy = data.taxonomy().stored()
    session.conf.set(BROADCAST_BYTES.key, 1000)
    return data, taxonomy


def documents(session, count: int = 2000):
    doc_expr = "to_json(struct(id, sha2(string(id), 256) AS text)) AS doc"
    return session.range(0, count, numPartitions=2).selectExpr(
        "string(id) AS id", doc_expr
    )


def get_shuffle_keys(df, capsys) -> list[str]:
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)


def test_multi_bucket_load_preserves_input_partitioning(session, tmp_path):
    TableFolder(session, str(tmp_path)).create("index", documents(session))
    assert [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ] == [1000, 1000]
    assert KeyedTable.open(session, str(tmp_path / "index")).read().count() == 2000


def test_names_above_broadcast_limit_match_identically_without_shuffle(
    spark, many_names, capsys
):
    data, taxonomy = many_names
    matched_df = interpret_taxonomy(data.table("occurrences"), taxonomy)
    assert get_shuffle_keys(matched_df, capsys) == []
    baseline = QueryInputs(spark, data.data_dir)
    expected_df = interpret_taxonomy(baseline.table("occurrences"), baseline.taxonomy())
    assert sorted(map(str, matched_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize("folder", [TableFolder])
def test_indexes_and_facet_tables_use_zstd(session, tmp_path, folder):
    folder(session, str(tmp_path)).table("any").create(documents(session))
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    assert {group.column(1).compression for group in row_groups} == {"ZSTD"}


def test_initial_load_is_compacted_only_when_upserts_reach_similar_size(
    session, tmp_path
):
    index = KeyedTable(session, str(tmp_path), ["id"])
    index.create(documents(session))
    initial_files = set(index.read().inputFiles())
    index.upsert(documents(session, 20))
    assert len(initial_files) == 2 and initial_files < set(index.read().inputFiles())
    index.upsert(documents(session, 2100))
    assert all("_bucket=" in path for path in index.read().inputFiles())
    assert sorted(index.read().collect()) == sorted(documents(session, 2100).collect())


def test_gzip_payloads_match_uncompressed_payloads(session, tmp_path):
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "zipped"
    df = documents(session, 2100)
    PayloadFolder(str(plain_dir)).create("index", df)
    PayloadFolder(str(gzip_dir), compression="gzip").create("index", df)
    bodies = sorted(
        gzip.decompress(file.read_bytes()) for file in gzip_dir.rglob("part-*")
    )
    assert bodies == sorted(file.read_bytes() for file in plain_dir.rglob("part-*"))
    actual_df = read_bulk(session, str(gzip_dir)).select("doc_id", "doc")
    assert len(bodies) == 4 and sorted(actual_df.collect()) == sorted(df.collect())


def test_query_table_and_upserts_use_zstd(session, tmp_path):
    index = QueryInputs(session, str(tmp_path)).new_table("index", "id")
    index.create(documents(session))
    index.upsert(documents(session, 20))
    assert [path.endswith(".zstd.parquet") for path in index.read().inputFiles()] == [
        True
    ] * 4


def test_documents_with_many_names_are_shuffled_only_by_id(many_names, capsys):
    data, taxonomy = many_names
    assert get_shuffle_keys(data.documents([taxon_facet(taxonomy)]), capsys) == [
        "id",
        "id",
    ]
