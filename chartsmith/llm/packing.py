"""Pack tokenised documents into sequences of fixed length, as few as possible.

Only the number of pieces of each length matters to the plan, and there are at most as many
lengths as a sequence has places.  So the driver plans on that histogram: sets of one or two
pieces that provably dominate every alternative are fixed first, the rest is placed
best-fit in descending order.  Pieces are then numbered within their length and look up
their place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.llm.word_tokens import WordTokenizer
from chartsmith.session import shared_dir

CAPACITY = 4096
END_ID = 1
PIECES = "doc_id {kind}, piece int, start long, length long, ids_crc32 long"


class _Plan:
    """Places for pieces by length: each entry fills equal slots of a range of sequences."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity = capacity
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.entries: list[tuple[int, int, int, int, int]] = []  # length, rank, sequence, per sequence, offset
        self.sequences = 0

    def place(self, length: int, first: int, many: int, each: int, offset: int) -> None:
        """Put ``each`` pieces into each of ``many`` sequences from ``first`` on."""
        self.entries.append((length, int(self.used[length]), first, each, offset))
        self.used[length] += many * each
        self.left[length] -= many * each

    def open(self, many: int) -> int:
        self.sequences += many
        return self.sequences - many


def _reduce(plan: _Plan) -> None:
    """Fix the sequences of pieces for which some set dominates all others.

    For a piece of length ``a`` with room ``r`` left, in descending order:
    a partner of exactly ``r`` dominates; if not even the two smallest pieces fit together,
    the largest partner that fits does; if nothing fits, the piece stays alone.
    """
    left, capacity = plan.left, plan.capacity
    for a in range(capacity, 0, -1):
        while left[a]:
            room = capacity - a
            left[a] -= 1
            fits = np.flatnonzero(left[:room + 1])
            smallest = fits[:1].repeat(2) if len(fits) and left[fits[0]] > 1 else fits[:2]
            left[a] += 1
            if not len(fits):
                first = plan.open(n := int(left[a]))
                plan.place(a, first, n, 1, 0)
                continue
            b = int(fits[-1])
            if b != room and len(smallest) == 2 and smallest.sum() <= room:
                break
            many = int(left[a] // 2 if a == b else min(left[a], left[b]))
            first = plan.open(many)
            plan.place(a, first, many, 1, 0)
            plan.place(b, first, many, 1, a)


def _best_fit(plan: _Plan) -> None:
    """Place what is left, longest first, each piece where it leaves least room."""
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of sequences
    by_room = np.zeros(plan.capacity + 1, np.int64)

    def add(room: int, first: int, many: int) -> None:
        if many and room:
            rooms.setdefault(room, []).append((first, many))
            by_room[room] += 1

    for length in range(plan.capacity, 0, -1):
        while n := int(plan.left[length]):
            fits = np.flatnonzero(by_room[length:])
            if len(fits):
                room = length + int(fits[0])
                first, many = rooms[room].pop()
                by_room[room] -= 1
            else:
                room = plan.capacity
                first = plan.open(many := -(-n // (room // length)))
            each = min(room // length, n)
            full = min(many, n // each)
            plan.place(length, first, full, each, plan.capacity - room)
            add(room - each * length, first, full)
            add(room, first + full, many - full)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Plan for ``counts[length]`` pieces of each length; entries sorted by length and rank."""
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return np.array(sorted(plan.entries), np.int64).reshape(-1, 5), plan.sequences


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                    doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids end with ``end_id`` (a null text is that id alone).  Only documents
    longer than ``capacity`` are cut, into full pieces and a rest.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for key, content in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(content or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(cut, PIECES.format(kind=kind)))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    Places in a sequence follow each other without gaps.  Which of several pieces of equal
    length takes which place depends on a hash of its other columns.
    """
    session = pieces.sparkSession
    shared_dir(session)
    pieces = pieces.checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan, _ = plan_sequences(counts, capacity)
    columns = pieces.columns
    # Numbers within a length run over hash buckets, so that a length many pieces share is
    # numbered by many tasks.
    buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_hash", F.xxhash64(*columns)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
               .withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = Window.partitionBy("length", "_bucket").orderBy("_hash", *columns)
    ranked = dealt.join(offsets, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_first") + F.row_number().over(within) - 1).select(*columns, "_rank")

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = 1 << 40
        starts = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            entry = plan[np.searchsorted(starts, length * span + rank, side="right") - 1]
            nth = rank - entry[:, 1]
            yield batch.drop(columns="_rank").assign(
                sequence_id=entry[:, 2] + nth // entry[:, 3],
                offset=entry[:, 4] + nth % entry[:, 3] * length)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(look_up, f"{schema}, sequence_id long, offset long")
