"""Tests that jobs expressible in SQL return the same schema and rows as their reference queries."""

import pytest
from starloom.plans.gym import expected_sql as gym_sql
from starloom.plans.gym import loads as gym_loads
from tests.support.compare import assert_matches_sql, read_table_rows


@pytest.mark.also_on("sf0.001", "awkward+huge")
@pytest.mark.parametrize(
    "load, sql",
    [
        (gym_loads.visit_etl_load, gym_sql.LOADED_FACTS),
        (gym_loads.visit_etl_paired_load, gym_sql.PAIRED_FACTS),
    ],
    ids=["visit_etl_load", "visit_etl_paired_load"],
)
def test_load_matches_sql_and_assigns_unique_ids_above_existing_max(
    spark, tables, load, sql
):
    facts_df = load(spark, tables)
    assert_matches_sql(facts_df.drop("visit_id"), tables, sql)
    visit_ids = [
        max(
            (fact["visit_id"] for fact in read_table_rows(tables, "visit_facts")),
            default=0,
        )
    ]
    visit_ids += sorted(fact.visit_id for fact in facts_df.collect())
    assert (
        visit_ids == sorted(set(visit_ids))
        and dict(facts_df.dtypes)["visit_id"] == "bigint"
    )
