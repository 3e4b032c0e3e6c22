import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    with_conflicting_columns,
)


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_documents()))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def shared_rows(data_dir):
    """Return a function that reads a table from the shared data directory as a list of dicts."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
