"""Fixtures that load the sample corpus as Python rows and force chunking of short texts."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    columns = ["doc_id", "text", "lang", "source"]
    return rows(pq.read_table(f"{sample_dir}/documents.parquet", columns=columns))


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(
        "barmill.llm.documents._PIECE", re.compile(rb".{1,3}\S*", re.DOTALL)
    )
