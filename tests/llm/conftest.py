"""Sample data fixtures shared by the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the directory of the medium-sized sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the text of each sample document, keyed by `doc_id`."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
