"""Helpers for small tables that the tests build themselves."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    def make(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return make
