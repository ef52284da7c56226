"""Helpers for inspecting physical plans and their execution metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def record_writes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Patch ``DataFrame.write`` and return a list that records every DataFrame written afterwards."""
    df_class, written_dfs = type(spark.range(1)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


def sum_plan_metric(collected_df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over plan nodes whose name starts with ``node_name``. The DataFrame must be collected first."""
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(node_name):
            total += node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += [children.apply(i) for i in range(children.size())]
    return total
