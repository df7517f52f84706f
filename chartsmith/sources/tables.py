"""Read the landed and reference tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartsmith.contract import TABLE_DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table under ``data_dir`` with its declared schema.

    The declared schema is enforced instead of inferred, so a file with drifting
    column types fails at the scan rather than deep inside a job; projections and
    filters applied later are still pushed into the Parquet reader.
    """
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(data_dir, name))
