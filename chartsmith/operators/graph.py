"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregation whose result feeds the next round more than
once, so the logical plan would double every round.  The state is therefore checkpointed
into the session's checkpoint folder: that cuts the plan and the lineage a lost executor
would replay.  Convergence is tested with one small aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsmith.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``nodes(id)``; ``edges(src, dst)`` undirected.  Edges are contracted until every
    component is a star around its smallest id: one half of a round hangs the larger
    neighbours of each node, the other the smaller ones and the node itself, on the
    smallest id next to it.  A chain shrinks by a constant factor a round, so few rounds
    do, and they go on until nothing changes.
    """
    shared_dir(edges.sparkSession)
    pair = F.col("src") != F.col("dst")
    links = edges.where(pair).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = links.distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
        hung = (both.where(F.col("dst") > F.col("src")).join(least, "src")
                .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        hung = hung.checkpoint()
        least = hung.groupBy("src").agg(F.min("dst").alias("low"))
        links = (hung.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(least.select("src", F.col("low").alias("dst"))).where(pair).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (nodes.select("id").distinct().join(links.select(F.col("src").alias("id"), F.col("dst").alias("label")), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


ROUNDS_PER_CHECKPOINT = 20


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank to a fixed point; ranks sum to 1.

    ``nodes(id)``; ``edges(src, dst, weight)``.  The mass of nodes without
    out-edges is spread evenly over all nodes, like the teleport mass.  With that
    choice the rank vector is proportional to the solution of
    ``y = (1 - d) / N + d * P'^T y``, where ``P'`` is the transition matrix with the
    rows of those nodes left empty, so each round needs no global sum: rounds are
    unrolled ``ROUNDS_PER_CHECKPOINT`` at a time into one plan, checkpointed, and
    normalised once at the end.  Stops when the L1 change over one batch of rounds,
    relative to the vector's mass, falls below ``tolerance``.
    """
    nodes = nodes.select("id").distinct()
    n = nodes.count()
    if not n or edges.isEmpty():
        return nodes.withColumn("rank", F.lit(1.0 / max(n, 1)))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    shared_dir(edges.sparkSession)
    # Kept hash-partitioned by source, so each round's join only moves the rank vector.
    trans = trans.repartition("src").checkpoint(eager=True)
    teleport = (1.0 - damping) / n

    def step(y: DataFrame) -> DataFrame:
        # Nodes without in-edges hold exactly the teleport value, so they are left
        # out of ``y`` and read back as ``teleport``: one join and one aggregate.
        pulled = trans.join(y.withColumnRenamed("id", "src"), "src", "left")
        mass = F.coalesce(F.col("y"), F.lit(teleport))
        return pulled.groupBy(F.col("dst").alias("id")).agg(
            (teleport + damping * F.sum(F.col("p") * mass)).alias("y"))

    y = step(trans.select(F.col("src").alias("id"), F.lit(1.0 / n).alias("y")).distinct())
    y = y.checkpoint(eager=True)
    done = 1
    while done < max_rounds:
        cur = y
        for _ in range(ROUNDS_PER_CHECKPOINT):
            cur = step(cur)
        done += ROUNDS_PER_CHECKPOINT
        cur = cur.checkpoint(eager=True)
        stats = (cur.join(y.withColumnRenamed("y", "_old"), "id", "full")
                 .agg(F.sum(F.abs(F.coalesce("y", F.lit(teleport)) - F.coalesce("_old", F.lit(teleport))))
                      .alias("delta"), F.sum("y").alias("mass"))
                 .first())
        y = cur
        if stats["delta"] <= tolerance * (stats["mass"] or 1.0):
            break
    else:
        raise RuntimeError(f"ranks still change after {done} rounds")
    full = nodes.select("id").distinct().join(y, "id", "left").select(
        "id", F.coalesce(F.col("y"), F.lit(teleport)).alias("y")).checkpoint(eager=True)
    total = full.agg(F.sum("y")).first()[0]
    return full.select("id", (F.col("y") / F.lit(total)).alias("rank"))
