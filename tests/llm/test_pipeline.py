import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    write_corpus,
)

# An insult made up for the test.
INSULT = "grozzwicker"


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write the input tables. IDs under 100 are toxic if they end in 0; the rest are special cases."""
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (n, generate_text(n, 40) + f" {INSULT}" * (n % 10 == 0)) for n in range(100)
    ]
    rows += [
        (101, generate_text(1, 40)),
        (102, f"{generate_text(2, 40)}!\n{generate_text(102, 30)}"),
        (103, generate_text(103, 3000)),
        (104, generate_text(103, 3000) + " two more"),
        (105, f"{generate_text(105, 30)} {generate_text(500, 40)}"),
        (106, None),
    ]
    labels = {
        "doc_id": list(range(100)),
        "toxic": [int(n % 10 == 0) for n in range(100)],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    write_corpus(data_dir, [(0, generate_text(500, 40))], "benchmark", "item_id")
    return write_corpus(data_dir, rows)


def test_pipeline_applies_every_stage(spark, planted_dir):
    tokens_by_doc = dict(
        corpus_pipeline.run(spark, planted_dir).select("doc_id", "token_ids").collect()
    )
    assert set(tokens_by_doc) == {n for n in range(100) if n % 10} | {102, 103, 106}
    expected = (
        corpus_pipeline.load_word_codec()
        .encode(pa.array([generate_text(102, 30), ""]))
        .to_pylist()
    )
    assert [tokens_by_doc[102], tokens_by_doc[106]] == expected


def test_empty_corpus_returns_no_rows(spark, planted_dir, tmp_path):
    shutil.copytree(planted_dir, tmp_path, dirs_exist_ok=True)
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("toxicity", 0),
        ("line_dedup", 1),
        ("simhash_near_dedup", 5),
        ("decontamination", 0),
    ],
)
def test_filter_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, planted_dir, name, lost
):
    extra_columns = (
        "bigint(length(text)) AS n_chars",
        "'x' AS score",
        "map(1, 2) AS leaks",
        "3 AS _key",
    )
    docs = create_corpus_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *extra_columns, "string(NULL) AS n_lines"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    filtered_df = stage(spark, docs, planted_dir)
    assert filtered_df.dtypes == docs.dtypes
    before = to_multiset(docs.drop("leaks"))
    after = to_multiset(filtered_df.drop("leaks"))
    assert after <= before and after.total() == before.total() - lost
    assert stage(spark, docs.limit(0), planted_dir).isEmpty()


def test_line_dedup_updates_n_chars(spark, planted_dir):
    docs = create_corpus_df(spark, [(1, "één"), (2, "één\ntwéé")])
    docs = docs.selectExpr("*", "length(text) AS n_chars")
    cleaned_df = corpus_pipeline.line_dedup(spark, docs, planted_dir)
    assert to_multiset(cleaned_df) == to_multiset([(1, "één", 3), (2, "twéé", 4)])


def test_encoding_returns_one_row_per_edge_case_row(spark, planted_dir):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'x' AS token_ids", "1 AS decoded"
    )
    encoded_df = corpus_pipeline.bpe_encoding(spark, docs, planted_dir)
    expected = [(doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(encoded_df.selectExpr("doc_id", "n_tokens > 0")) == to_multiset(
        expected
    )
    assert corpus_pipeline.bpe_encoding(spark, docs.limit(0), planted_dir).isEmpty()


def test_checkpointed_stages_report_output_row_counts(spark, planted_dir, tmp_path):
    stage_results = corpus_pipeline.run_into(spark, planted_dir, str(tmp_path))
    assert [result.rows for result in stage_results] == [96, 95, 94, 93, 93]
    encoded_df = spark.read.parquet(stage_results[-1].path)
    assert to_multiset(
        encoded_df.filter("doc_id > 100").selectExpr("doc_id", "n_tokens > 0")
    ) == to_multiset([(102, True), (103, True), (106, False)])


def test_resumed_job_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path_factory, monkeypatch
):
    data_dir = tmp_path_factory.mktemp("data")
    output_dir = tmp_path_factory.mktemp("output")
    for table in corpus_pipeline.INPUT_TABLES:
        write_corpus(data_dir, [(n, generate_text(n, 3)) for n in range(6)], table)

    def run_pipeline(failing_stage: int | None = None) -> tuple[list[int], list[int]]:
        """Run three stages that each drop one document; return executed stages and all row counts."""
        executed_stages = []

        def drop_document(stage_index, spark, docs, sf_dir):
            executed_stages.append(stage_index)
            else_expr = (
                "raise_error('stopped')" if stage_index == failing_stage else "false"
            )
            return docs.filter(f"if(doc_id != {stage_index}, true, {else_expr})")

        stages = [(f"drop_{n}", partial(drop_document, n)) for n in range(3)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        stage_results = corpus_pipeline.run_into(spark, str(data_dir), str(output_dir))
        return executed_stages, [result.rows for result in stage_results]

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(failing_stage=1)
    assert run_pipeline() == ([1, 2], [5, 4, 3])
    assert run_pipeline() == ([], [5, 4, 3])
    (output_dir / "drop_1.json").unlink()
    assert run_pipeline() == ([1, 2], [5, 4, 3])
    write_corpus(data_dir, [(0, "another item")], "benchmark")
    assert run_pipeline() == ([0, 1, 2], [5, 4, 3])
    write_corpus(data_dir, [])
    assert run_pipeline() == ([0, 1, 2], [0, 0, 0])
