"""Tables laid out for their readers: bucketed by a distribution key, sorted inside buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About 256 MB of compressed history.
ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8


def write_clustered(spark: SparkSession, df: DataFrame, table: str, path: str, dist_key: str,
                    sort_keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Save ``df`` as a catalog table bucketed by ``dist_key`` and sorted by ``sort_keys``.

    The number of buckets follows the number of rows.  Rows are dealt out in ranges of bucket and
    sort keys, at splitters sampled from the data: a small bucket is one sorted file, and a
    bucket that a popular key fills becomes several, each sorted and with its own span of the
    sort keys, written by as many tasks.  Joins and aggregations on ``dist_key`` read the
    buckets without a shuffle; filters on the first sort key skip files.
    """
    buckets = max(MIN_BUCKETS, -(-df.count() // rows_per_bucket))
    # The same function as the writer's, so that a range holds whole buckets or a part of one.
    bucket = F.pmod(F.hash(dist_key), F.lit(buckets))
    (df.repartitionByRange(bucket, *sort_keys).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, dist_key).sortBy(*sort_keys)
     .option("path", path).saveAsTable(table))
    return spark.table(table)
