"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. See
``specimill.llm`` for how nulls, duplicate rows, empty tables and extra columns are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import bpe
from specimill.llm.decontamination import drop_contaminated
from specimill.llm.lines import drop_repeated_lines
from specimill.llm.queries import (
    TOKEN_DIGESTS,
    read_table,
    train_toxicity_model,
    load_word_codec,
)
from specimill.llm.simhash import drop_near_duplicates
from specimill.llm.stages import StageCheckpoint, files_version, get_or_compute_stage
from specimill.runtime.session import get_or_create_session, with_defaults
from specimill.runtime.workspace import materialize, scratch

INPUT_TABLES = ("documents", "labels", "benchmark")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table.

    Null or empty text is scored as text with no notable features.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``.

    A document is dropped if this removes all its words. Documents with null text or no words to
    begin with are kept.
    """
    with_defaults(spark)
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    dtype = docs.schema["n_chars"].dataType.simpleString()
    return with_columns(
        deduplicated, n_chars=f"coalesce(CAST(length(text) AS {dtype}), n_chars)"
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest row of each near-duplicate group. Texts without words form one group."""
    with_defaults(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and BPE ``token_ids``, with digests of the ids and decoded text.

    Null or empty text produces no tokens.
    """
    with_defaults(spark)
    encoded = bpe.encode(docs, load_word_codec(), decoded=True)
    return encoded.select("doc_id", *aliased_columns(**TOKEN_DIGESTS), "token_ids")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing to Parquet between stages."""
    with scratch(spark) as persist_result:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return persist_result(stage(spark, docs, sf_dir), name)


def run_into(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> list[StageCheckpoint]:
    """Like ``run``, but checkpoint each stage in ``output_dir`` and return the checkpoints.

    A rerun skips a completed stage unless the input files have changed or the checkpoint record of
    that stage or an earlier one is missing. A stage's table can be deleted once the next stage is
    checkpointed. Code and vocabulary changes are not detected and require a new output directory.
    """
    tables = {name: read_table(spark, sf_dir, name) for name in INPUT_TABLES}
    input_version = "-".join(map(files_version, tables.values()))
    checkpoints = []

    def run_stage(stage) -> DataFrame:
        docs = (
            spark.read.parquet(checkpoints[-1].path)
            if checkpoints
            else tables["documents"]
        )
        return stage(spark, docs, sf_dir)

    for name, stage in STAGES:
        checkpoints.append(
            get_or_compute_stage(
                spark, output_dir, name, input_version, partial(run_stage, stage)
            )
        )
        input_version = checkpoints[-1].path
    return checkpoints


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and turn it into token ids."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    for checkpoint in run_into(get_or_create_session(), args.data_dir, args.output_dir):
        print(f"{checkpoint.stage:<20}{checkpoint.rows:>16,} rows  {checkpoint.path}")


if __name__ == "__main__":
    main()
