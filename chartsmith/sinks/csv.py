"""Headerless, load-ready CSV files for bulk loaders (``COPY ... FROM ... WITH CSV``).

Conventions of a bulk loader's CSV format: fields are quoted with ``"`` when they
need it and an embedded quote is doubled; NULL is an unquoted empty field and an
empty string is a quoted empty field; white space is data and is never trimmed.
Timestamps keep microseconds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Reading: the parser reports an unquoted empty field as ``nullValue`` and a quoted
# empty field as ``emptyValue``.  Each read draws a fresh random ``nullValue``, which no
# field can equal, so only unquoted empty fields become NULL.

CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


def export_bulk_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` of ``df`` in that order as headerless CSV part files."""
    df.select(*columns).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_bulk_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read files written by ``export_bulk_csv`` back with their schema."""
    return spark.read.schema(ddl).options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)
