"""Small odd tables for the operators on training data."""

from __future__ import annotations

import pytest

from . import odd_documents


@pytest.fixture(scope="session")
def documents(spark):
    return odd_documents.documents(spark).cache()


@pytest.fixture(scope="session")
def labels(spark):
    return odd_documents.labels(spark).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return odd_documents.empty(spark)
