"""Corpus tests run from a checkout: workers must find the package too."""

from __future__ import annotations

import pytest

from driftpanel.llm.workers import share_package

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def shared_package(spark):
    share_package(spark)


@pytest.fixture
def corpus(spark):
    """Builds a documents table from texts; ids ascend, sources repeat."""

    def build(texts, first=0):
        rows = [(first + i, t, "en", None if i % 3 == 2 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
