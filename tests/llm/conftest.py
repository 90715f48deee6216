import pyarrow.parquet as pq
import pytest

from patronmart.sinks.scratch import written
from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that materializes rows as a documents DataFrame."""
    return lambda rows: written(documents(spark, list(rows)))


@pytest.fixture(scope="session")
def odd(corpus):
    return corpus(edge_case_rows())


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus([])


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_quality(sample) -> dict[int, int]:
    table = pq.read_table(f"{sample}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
