import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def supplied_texts(medium_dir):
    """Return the document texts from the sample dataset, keyed by ``doc_id``."""
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
