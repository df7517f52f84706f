"""Exact nearest vectors by inner product, without an approximate index.

Vectors are laid out as postings: for every dimension the rows that are not zero there, with
their values.  A query adds each of its weights, times the postings of that dimension, into
an array with a score for every candidate; the best are then found by partition selection.
Query and candidate rows meet in blocks, so neither side is sent whole to a task, and the
best of each block are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16
TILE_QUERIES, TILE_ROWS = 16, 8192
DENSE_FROM = 0.5
_NEVER = np.iinfo(np.int64).min


def _entries(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and value of every component that is not zero."""
    sizes = vectors.map(len).to_numpy(np.int64)
    if not sizes.sum():
        return (np.zeros(0, np.int64),) * 3
    values = np.concatenate(vectors.to_list()).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    dim = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = values != 0
    return row[keep], dim[keep], values[keep]


def _postings(vectors: pd.Series) -> dict[int, tuple[np.ndarray | None, np.ndarray]]:
    """For each dimension its rows and values; a well-filled one has a value for every row."""
    row, dim, value = _entries(vectors)
    order = np.argsort(dim, kind="stable")
    found = {}
    for part in np.split(order, np.flatnonzero(np.diff(dim[order])) + 1) if len(order) else []:
        if len(part) > DENSE_FROM * len(vectors):
            column = np.zeros(len(vectors), np.int64)
            column[row[part]] = value[part]
            found[int(dim[part[0]])] = None, column
        else:
            found[int(dim[part[0]])] = row[part], value[part]
    return found


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ``rows`` for each query: ``query_id, vec_id, score``; ids that match never pair."""
    rows = rows.sort_values("vec_id")
    found = []
    for at in range(0, len(rows), TILE_ROWS):
        tile = rows.iloc[at:at + TILE_ROWS]
        ids, postings = tile["vec_id"].to_numpy(), _postings(tile["vector"])
        for first in range(0, len(queries), TILE_QUERIES):
            mine = queries.iloc[first:first + TILE_QUERIES]
            query, dim, weight = _entries(mine["vector"])
            scores = np.zeros((len(mine), len(tile)), np.int64)
            for d in np.unique(dim):
                if d in postings:
                    (to, values), hit = postings[d], dim == d
                    q, w = query[hit], weight[hit, None]
                    if to is not None:
                        scores[np.ix_(q, to)] += w * values
                    elif len(q) == len(mine):
                        scores += w * values
                    else:
                        scores[q] += w * values
            asked = mine["vec_id"].to_numpy()
            scores[asked[:, None] == ids] = _NEVER
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for q, own in enumerate(scores):
                above = np.flatnonzero(own > least[q])
                level = np.flatnonzero(own == least[q])[:k - len(above)]  # ids are in order
                best = np.concatenate([above, level])
                best = best[own[best] != _NEVER]
                found.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[best], "score": own[best]}))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    found = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, ties to smaller ids.

    Both frames hold ``vec_id`` (long) and ``vector`` (array of long).  Returns ``query_id,
    rank, vec_id, score``, fewer than ``k`` where there are fewer rows; a query never finds
    its own id.  A shorter vector counts as zero in the dimensions it lacks; rows with a
    null id or vector, or a null component, take no part.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries, rows = (df.select("vec_id", "vector").where(whole) for df in (queries, rows))
    n_queries, n_rows = queries.count(), rows.count()
    parallel = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(-(-n_rows // BLOCK_ROWS), min(parallel, -(-n_rows // 256)), 1)
    query_blocks = max(-(-n_queries // BLOCK_ROWS), 1)

    def block(of: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(of)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("_q", block(query_blocks, 1)).withColumn("_r", every(row_blocks))
    right = rows.withColumn("_r", block(row_blocks, 2)).withColumn("_q", every(query_blocks))
    best = left.groupBy("_q", "_r").cogroup(right.groupBy("_q", "_r")).applyInPandas(
        lambda q, r: best_in_block(q, r, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
