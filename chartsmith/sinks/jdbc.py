"""Append snapshots to a relational warehouse over JDBC.

Spark matches DataFrame columns to the target's columns by name when appending, so
the frame's column order does not matter.  Each write task opens one connection:
``num_partitions`` bounds concurrent connections and ``batch_size`` the rows per
round trip.  JDBC commits per task, so a failed job can leave part of a batch;
the partitioned Parquet target is the one that is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartsmith.contract import WAREHOUSE_COLUMNS


def warehouse_column_types() -> str:
    """``createTableColumnTypes`` for the warehouse table (VARCHAR lengths, INTEGER, TIMESTAMP)."""
    parts = []
    for name, typ, max_len, _ in WAREHOUSE_COLUMNS:
        if typ == "STRING":
            parts.append(f"{name} VARCHAR({max_len})")
        elif typ == "INT":
            parts.append(f"{name} INTEGER")
        else:
            parts.append(f"{name} TIMESTAMP")
    return ", ".join(parts)


def ensure_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Create the target with the warehouse types if it is missing; leave it alone otherwise."""
    names = [c[0] for c in WAREHOUSE_COLUMNS]
    (df.select(*names).limit(0).write.format("jdbc").mode("ignore")
     .option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", warehouse_column_types())
     .options(**properties).save())


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` with at most ``num_partitions`` open connections."""
    (df.repartition(num_partitions).write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table)
     .option("numPartitions", str(num_partitions))
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .options(**properties).save())
