"""Partitioned Parquet targets and atomically replaced catalog tables.

* ``overwrite_partitions`` replaces only the partitions present in the frame
  (dynamic partition overwrite), so a rerun of the same dates rewrites them with the
  same rows and leaves every other date untouched.
* ``replace_table`` writes a new immutable version folder and then points the
  catalog table at it, so readers see either the old or the new table, never a
  half-written one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def ensure_target(spark: SparkSession, path: str, ddl: str,
                  partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet dataset at ``path`` unless one already exists."""
    (spark.createDataFrame([], ddl).write.mode("ignore")
     .partitionBy(*partition_by).parquet(path))


def read_target(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Replace exactly the partitions that ``df`` holds rows for.

    The ``rebalance`` hint clusters rows by the partition columns so each task
    writes few files, while adaptive execution splits a partition too large for
    one task (one day of a large load) and packs small ones together.  Rows that are
    ``gathered`` by partition already are written as they lie.
    """
    rows = df if gathered else df.hint("rebalance", *partition_by)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_whole_partitions(df: DataFrame, path: str, partition_by: str, values: Sequence,
                             gathered: bool = False) -> None:
    """Replace the partitions named in ``values``, also those that ``df`` has no rows for."""
    overwrite_partitions(df, path, [partition_by], gathered)
    now = {r[0] for r in df.select(partition_by).distinct().collect()}
    if not set(values) - now:
        return
    try:
        stored = df.sparkSession.read.schema(df.schema).parquet(path).select(partition_by).distinct().collect()
    except AnalysisException:  # nothing has ever been written
        return
    for value in sorted({r[0] for r in stored}.intersection(values) - now):
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def append_rows(df: DataFrame, path: str, columns: Sequence[str],
                partition_by: Sequence[str] = ()) -> None:
    """Append rows, matching columns by name and never touching stored files."""
    df.select(*columns).write.mode("append").partitionBy(*partition_by).parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` to ``path`` in the shared folder and read it back.

    Checks and writes that follow then see one fixed result, and lineage stops
    here, so a lost executor never forces the upstream parse to rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def replace_table(spark: SparkSession, df: DataFrame, table: str, root: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and switch ``table`` to it atomically.

    ``df`` may read the current version of ``table``: the new version goes to a
    fresh folder, and only the catalog pointer changes at the end.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        try:
            spark.catalog.createTable(table, path=version, source="parquet")
        except AnalysisException:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, root: str,
                       partition_col: str) -> list:
    """Replace the partitions of ``table`` that ``df`` holds rows for, one pointer swap each.

    ``df`` holds the complete new content of those partitions (it may read their
    current content).  It is written to a fresh version folder; then each partition
    of the catalog table is pointed at its new folder, a metadata-only change that
    readers see at once.  Partitions absent from ``df`` are neither read nor rewritten.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    (df.hint("rebalance", partition_col).write.mode("errorifexists")
     .partitionBy(partition_col).parquet(version))
    written = spark.read.schema(df.schema).parquet(version)
    values = [r[0] for r in written.select(partition_col).distinct().collect()]
    for value in values:
        location = f"{version}/{partition_col}={value}"
        spec = f"{partition_col}='{value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    return values
