"""Tests for the command-line interface."""

from datetime import date

from starloom import cli
from starloom.sources.store import TableStore
from tests.support.compare import tuples_of


def test_options_are_passed_to_job(spark, tables_named, tmp_path):
    store_dir = str(tmp_path / "warehouse")
    result_dir = str(tmp_path / "result")
    date_range_args = ["--start", "2028-02-28", "--end", "2028-02-29"]
    cli.main(
        [
            "calendar_fill",
            tables_named("empty"),
            *date_range_args,
            "--warehouse-dir",
            store_dir,
            "--result-dir",
            result_dir,
        ]
    )
    expected = [(date(2028, 2, 28), "Monday   "), (date(2028, 2, 29), "Tuesday  ")]
    assert tuples_of(spark.read.parquet(result_dir), "date_key", "day_name") == expected
    assert (
        tuples_of(TableStore(spark, store_dir).read("dim_date"), "date_key", "day_name")
        == expected
    )
