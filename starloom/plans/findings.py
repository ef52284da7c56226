"""Publish the findings of a data quality check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.sources.store import TableStore


def publish_findings(
    findings: DataFrame, rule_cols: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Write ``findings`` and ``findings_per_rule`` in one transaction, and return the stored findings."""
    store = TableStore(findings.sparkSession, output_dir)
    with store.transaction() as transaction:
        transaction.replace("findings", findings)
        transaction.replace(
            "findings_per_rule",
            transaction.read("findings").groupBy(*rule_cols).count(),
        )
    return store.read("findings")
