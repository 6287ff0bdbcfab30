import pyarrow.parquet as pq
import pytest


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts (IDs start at 0) or (ID, text) pairs."""

    def make_documents(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
