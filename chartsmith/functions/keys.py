"""Key and classification helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*cols: Column, sep: str = "") -> Column:
    """Concatenate key parts; NULL when any part is NULL.

    The snapshot key joins a track id and a two-letter market with no separator,
    which stays unambiguous only because market codes have a fixed width.
    """
    if sep:
        parts = []
        for i, c in enumerate(cols):
            if i:
                parts.append(F.lit(sep))
            parts.append(c)
        return F.concat(*parts)
    return F.concat(*cols)


def status_class(status: Column) -> Column:
    """HTTP status class: timeout (NULL), ok (200), client (4xx), server (5xx) or other."""
    return (F.when(status.isNull(), "timeout")
            .when(status == 200, "ok")
            .when(status.between(400, 499), "client")
            .when(status.between(500, 599), "server")
            .otherwise("other"))
