"""Fixtures for the corpus tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cardfolio.session import temporary_settings
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def native(monkeypatch):
    """Fail if any written DataFrame runs Python on the executors or uses a Cartesian or nested loop join."""
    original_init = DataFrameWriter.__init__

    def check_plan(writer, df):
        assert not re.findall(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df)
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", check_plan)
