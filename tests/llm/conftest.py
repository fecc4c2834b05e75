import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request, samples) -> str:
    return str(samples / (request.config.getoption("samples", None) or "sf0.001"))


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))
