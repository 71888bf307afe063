from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from watchtally.sinks.folders import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return a DataFrame of edge-case documents.

    Covers nulls in every column, empty and very long texts, ties, duplicate rows and IDs, and conflicting column names.
    """
    return with_conflicting_columns(materialize(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(documents(spark, []))


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
