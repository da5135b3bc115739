import pytest

from tests.llm.corpus import documents


@pytest.fixture
def docs(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return lambda rows: documents(spark, rows)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
