from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from triplesift.plans import lineage


@pytest.fixture
def assert_no_python(monkeypatch):
    """Assert that the plans of a result and its stored intermediates contain no Python UDFs."""
    stored_dfs, original_store = [], lineage.store

    def store_spy(df: DataFrame, *args) -> DataFrame:
        stored_dfs.append(df)
        return original_store(df, *args)

    def check_plans(result_df: DataFrame) -> None:
        assert stored_dfs
        for df in (*stored_dfs, result_df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("Python|Pandas|InArrow", plan)

    monkeypatch.setattr(lineage, "store", store_spy)
    return check_plans
