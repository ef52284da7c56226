"""Hash-bucketed Parquet directories that can be joined on the bucket columns without a shuffle.

Spark only writes and recognises buckets through its catalog. The tables registered here are external
and last for one job, so dropping them deletes no files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from starloom.sources.files import qualify_path


class Buckets(NamedTuple):
    """A layout that hashes rows into ``number`` buckets on the ``by`` columns and sorts each file by them."""

    number: int
    by: Sequence[str]

    @property
    def of_row(self) -> Column:
        """The bucket id that Spark assigns to a row on write."""
        return pmod(F.hash(*self.by), lit(self.number))

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write to a new directory. Each task writes one file per bucket it holds, so repartition by bucket first."""
        writer = (
            df.write.partitionBy(*partition_by)
            .bucketBy(self.number, *self.by)
            .sortBy(*self.by)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=qualify_path(df.sparkSession, path)
            )

    @contextmanager
    def scan(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield the files directly in ``folders`` under ``root`` as one bucketed table, valid only within the context."""
        bucket_columns, root = ", ".join(self.by), qualify_path(spark, root)
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, folder_no int) USING parquet PARTITIONED BY (folder_no) "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.number} BUCKETS {_location_clause(root, table_name)}"
            )
            if folders:
                partition_specs = [
                    f"PARTITION (folder_no = {i}) {_location_clause(root, folder)}"
                    for i, folder in enumerate(folders)
                ]
                spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield spark.table(table_name).drop("folder_no")


def _location_clause(root: str, folder: str) -> str:
    escaped_path = f"{root}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"starloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
