"""Read and write delivery batches: CSV files with headers, in one ``batch_no=<n>`` partition per batch.

Null is encoded as an empty field and the empty string as a pair of quotes. Spaces, commas, quotes
and line breaks inside a value are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FOLDER_PREFIX = "batch_no="
# Multiline CSV files are not splittable, so cap the file size to bound the input of each read task.
ROWS_PER_FILE = 1_000_000


def write_deliveries(records: DataFrame, folder: str) -> None:
    """Append the records as CSV, partitioned by ``batch_no``."""
    writer = records.write.mode("append").partitionBy("batch_no")
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def list_deliveries(spark: SparkSession, folder: str) -> list[int]:
    """Return the batch numbers in ``folder`` in ascending order."""
    names = files.list_names(spark, folder)
    return sorted(
        int(name.removeprefix(FOLDER_PREFIX))
        for name in names
        if name.startswith(FOLDER_PREFIX)
    )


def read_deliveries(
    spark: SparkSession, folder: str, batch_numbers: Sequence[int], schema: str
) -> DataFrame:
    """Read the given batches; a header or value that does not match ``schema`` fails the job."""
    # By default the reader also treats empty strings as null. A random nullValue that appears in no file prevents that.
    strict_options = {
        "nullValue": uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, **strict_options, basePath=folder
    )
    return reader.csv(
        [f"{folder}/{FOLDER_PREFIX}{batch_no}" for batch_no in batch_numbers]
    )
