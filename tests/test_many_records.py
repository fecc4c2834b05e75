"""Per-task sort size stays bounded as the record count grows."""

import re

import pytest

from specimill.analytics import search
from specimill.operators.verbatim import build_records_from_tables
from specimill.queries.discovery import faceted_search
from specimill.runtime.settings import GROUPING_BYTES, HOT_GROUP_ROWS
from specimill.runtime.sizing import estimate_grouping_tasks
from specimill.terms import CONTENT_COLUMNS
from tests.shuffles import create_large_scale_session
from tests.test_hot_ids import build_media_extension


def create_small_task_session(spark, bytes_per_task: int):
    session = create_large_scale_session(spark)
    session.conf.set(GROUPING_BYTES.key, bytes_per_task)
    return session


def create_harvest_df(
    session, count: int, id_expr: str = "string(n)", value_expr: str = "n % 5"
):
    columns = (f"string({value_expr}) AS {column}" for column in CONTENT_COLUMNS)
    df = session.range(0, count, 1, 8).toDF("n")
    return df.selectExpr(
        "n", f"{id_expr} AS id", *columns, "timestamp_seconds(n) AS harvested_at"
    )


def get_shuffle_stages(df, capsys) -> list[tuple[int, str]]:
    """Return the partition count and child operator of each hash shuffle in the plan."""
    df.explain()
    pattern = r"Exchange hashpartitioning\(.*?, (\d+)\).*\n\W*(\w+)"
    return [
        (int(tasks), child)
        for tasks, child in re.findall(pattern, capsys.readouterr().out)
    ]


def test_task_count_scales_with_text_size(spark):
    task_bytes = GROUPING_BYTES.of(spark)
    cores = spark.sparkContext.defaultParallelism
    assert (
        estimate_grouping_tasks(spark, 0)
        is estimate_grouping_tasks(spark, task_bytes)
        is None
    )
    assert estimate_grouping_tasks(spark, 500 * cores * task_bytes) == 500 * cores
    assert estimate_grouping_tasks(spark, 500 * cores * task_bytes + 1) == 501 * cores


def test_larger_tables_use_more_tasks_without_pre_shuffle_sort(spark, capsys):
    session = create_small_task_session(spark, 30_000)
    cores = spark.sparkContext.defaultParallelism
    for tasks in (5 * cores, 10 * cores):
        df = create_harvest_df(session, 100 * tasks)
        stages = get_shuffle_stages(
            build_records_from_tables(df, build_media_extension(df)), capsys
        )
        assert stages == [(tasks, "Project")] * 2


def test_faceted_search_stores_documents_with_zstd(spark, worked_dir, monkeypatch):
    monkeypatch.setattr(search, "faceted_search", lambda documents, **_: documents)
    input_files = faceted_search(spark, str(worked_dir)).inputFiles()
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)
