"""Tests for the persisted order star schema."""

from starloom.plans.orders.star import order_star_build
from starloom.sources.store import TableStore
from tests.support.compare import read_table_rows, tuples_of


def test_every_line_item_is_loaded_or_quarantined_after_rerun(
    spark, tables_named, tmp_path
):
    tables = tables_named("awkward")
    for _ in range(2):
        facts_df = order_star_build(spark, tables, str(tmp_path))
    reasons = tuples_of(
        TableStore(spark, str(tmp_path)).read("quarantined_lines"), "reason"
    )
    assert facts_df.count() + len(reasons) == len(read_table_rows(tables, "lineitem"))
    unknown_key_reasons = {
        f"unknown_{entity}"
        for entity in ("order", "customer", "nation", "part", "supplier")
    }
    assert {reason for (reason,) in reasons} == {*unknown_key_reasons, "no_order_date"}
