"""Check that operators avoid shuffle skew when a third of all rows share the same text."""

import pytest
from pyspark.sql import DataFrame

from specimill.llm import queries, toxicity
from specimill.llm.alignment import align_tokens
from specimill.llm.lines import remove_repeated_lines
from specimill.llm.pii import find_personal_data
from specimill.llm.secrets import GENERIC_RULES, SecretLedger
from specimill.llm.simhash import near_duplicate_groups
from specimill.llm.substrings import remove_repeated_passages
from specimill.llm.urls import filter_urls
from specimill.runtime.workspace import materialize, new_work_path
from tests.llm.corpora import create_corpus_df, generate_text
from tests.shuffles import COPIES, create_large_scale_session, find_skewed_shuffles

# The email address and password are fake test data.
REPEATED_TEXT = "write to desk@example.org and say password=notreal123 to be let in"


def judged_urls(docs: DataFrame) -> DataFrame:
    pages = docs.selectExpr("doc_id", "'https://example.org/' || md5(text) AS url")
    return filter_urls(pages, pages.filter("doc_id % 2 = 0"))


def scanned_twice(docs: DataFrame) -> DataFrame:
    ledger = SecretLedger(docs.sparkSession, new_work_path(docs.sparkSession, "ledger"))
    ledger.update(docs, GENERIC_RULES)
    return ledger.scan(docs)


def scored(docs: DataFrame) -> DataFrame:
    return toxicity.train(
        docs, docs.selectExpr("doc_id", "doc_id % 3 = 0 AS toxic")
    ).score(docs)


OPERATORS = {
    "alignment": lambda docs: align_tokens(
        docs, queries.load_tokenizer_pair()
    ).agreement(),
    "passages": remove_repeated_passages,
    "toxicity": scored,
    "lines": remove_repeated_lines,
    "pii": find_personal_data,
    "secrets": scanned_twice,
    "simhash": near_duplicate_groups,
    "urls": judged_urls,
}


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    texts = [
        generate_text(n, 12) if n % 3 else REPEATED_TEXT for n in range(3 * COPIES)
    ]
    texts += [REPEATED_TEXT.replace("desk", f"des{letter}") for letter in "abcdefgh"]
    return materialize(
        create_corpus_df(
            create_large_scale_session(spark), enumerate(texts)
        ).repartition(8)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicates_do_not_cause_shuffle_skew(crowded, name):
    assert find_skewed_shuffles(lambda: OPERATORS[name](crowded)) == []
