"""Track which change requests a store has already processed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from starloom.operators.joins import filter_to_range
from starloom.sources.store import Snapshot, Transaction

REQUEST_ORDER = ("batch_no", "request_id")


def get_unapplied_requests(store: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the requests that no earlier commit has recorded as applied."""
    if not store.has("applied_requests"):
        return requests
    applied = filter_to_range(store.read("applied_requests"), requests, "request_id")
    return requests.join(applied, "request_id", "left_anti")


def record_requests(
    transaction: Transaction, requests: DataFrame, problem: Column
) -> None:
    """Record all requests as applied, and log those with a non-null ``problem`` as rejected for that reason."""
    transaction.append("applied_requests", requests.select("request_id"))
    transaction.append(
        "rejected_requests",
        requests.withColumn("reason", problem).dropna(subset="reason"),
    )
