"""Assertions on the physical plan of a query."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, Python UDF or single-partition window."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def enable_write_plan_checks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Run `assert_scalable` on every Parquet write, since a job's result only reads tables back."""
    original_parquet = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
