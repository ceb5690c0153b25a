"""Fixtures for the sample corpus and the edge-case documents that every operator must handle."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus(sample_export) -> str:
    """Return the directory containing 1,000 sample documents, their labels, a benchmark and embeddings."""
    return sample_export


@pytest.fixture(scope="session")
def sample_texts(corpus) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
