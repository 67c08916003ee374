"""Fixtures for the corpus tests. All text in this package is synthetic."""

import os
from pathlib import Path

import pandas as pd
import pytest

from tabscore.operators import joins
from tests.llm.samples import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus(medium_data):
    """Return the sample documents joined with their labels, indexed by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(Path(medium_data) / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
