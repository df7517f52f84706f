"""Ranked lexical search with the roles of query and corpus reversed.

The items searched for are few, the documents many.  So the items' terms are indexed and sent
to the tasks, and the documents stream past them: each document's term counts look up the items
that hold the terms and add to their scores.  Every task keeps a heap of the best documents for
each item; the heaps are merged at the end.  Items are searched in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import chunked, flat, runs_of, word_hashes
from chartsmith.session import fresh_dir

BLOCK_BYTES = 8 << 20
BLOCK_ITEMS = 4096
CHUNK_BYTES = 4 << 20
LENGTH_SHARE = 25  # percent by which a document's length changes what its terms count
SCALE = 1_000_000_000
_HALF = 26
_TOTALS = -1

_CODES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_IN_TERM = (_CODES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_CODES >= 48) & (_CODES <= 57))


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of UTF-8 texts in order, and the number of terms of each text.

    A term is a run of ASCII letters and digits and characters beyond ASCII; only A-Z are
    lower-cased.
    """
    data, starts = flat(texts)
    data = _LOWER[data]
    begin, end = runs_of(_IN_TERM[data])
    first = np.searchsorted(begin, np.append(starts, len(data)))
    return word_hashes(data, begin, end), np.diff(first)


class ItemIndex:
    """The terms of a block of items, each with the items that hold it and how often."""

    def __init__(self, texts: list[bytes]):
        hashes, sizes = terms_of(texts)
        self.n_items = len(texts)
        self.terms, term = np.unique(hashes, return_inverse=True)
        posting, self.times = np.unique(term * self.n_items + np.repeat(np.arange(len(texts)), sizes),
                                        return_counts=True)
        self.item = posting % max(self.n_items, 1)
        self.first = np.searchsorted(posting, np.arange(len(self.terms) + 1) * self.n_items)

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and occurrences of each indexed term, and each document's length."""
        hashes, sizes = terms_of(texts)
        if not len(self.terms) or not len(hashes):
            return (np.zeros(0, np.int64),) * 3 + (sizes,)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        doc = np.repeat(np.arange(len(texts)), sizes)[known]
        pairs, tf = np.unique(doc * len(self.terms) + at[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), tf, sizes

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Sum of the values of each document's terms for every item: documents x items."""
        fan = self.first[term + 1] - self.first[term]
        each = np.repeat(np.arange(len(term)), fan)
        posting = np.arange(len(each)) + np.repeat(self.first[term] - (np.cumsum(fan) - fan), fan)
        cell = doc[each] * self.n_items + self.item[posting]
        value = value[each] * self.times[posting]
        # Floating-point sums of either half are exact.
        size = n_docs * self.n_items
        high = np.bincount(cell, value >> _HALF, size).astype(np.int64)
        low = np.bincount(cell, value & ((1 << _HALF) - 1), size).astype(np.int64)
        return ((high << _HALF) + low).reshape(n_docs, self.n_items)


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that ``holding`` of ``n_docs`` documents hold: rare terms count more."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


class BestDocuments:
    """For each item a heap of at most ``k`` documents, the worst of them on top."""

    def __init__(self, n_items: int, k: int):
        self.k, self.heaps = k, [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)

    def offer(self, scores: np.ndarray, ids: list[int | None]) -> None:
        for doc, item in zip(*(axis.tolist() for axis in np.nonzero(scores >= self.least))):
            # Of equal scores the smaller id is better, and a missing id the worst.
            own = -ids[doc] if ids[doc] is not None else -math.inf
            entry, heap = (int(scores[doc, item]), own), self.heaps[item]
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for item, heap in enumerate(self.heaps):
            for score, own in heap:
                yield item, None if own == -math.inf else -own, score


def _chunks(batch: pa.RecordBatch, n_items: int) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and texts in chunks whose bytes and scores fit the limit."""
    ids, texts = (batch.column(i).to_pylist() for i in (0, 1))
    for start, end in chunked((len(t) + 16 * n_items for t in texts), CHUNK_BYTES):
        yield ids[start:end], texts[start:end]


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best documents for one block of items: ``item_id, rank, doc_id, score``."""
    index = ItemIndex([bytes(row.text) for row in items])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, length = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            for _, texts in _chunks(batch, 0):
                _, term, _, sizes = index.count(texts)
                holding += np.bincount(term, minlength=len(holding))
                n_docs, length = n_docs + int(np.count_nonzero(sizes)), length + int(sizes.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([_TOTALS, *seen], pa.int64()), "n": pa.array([n_docs, *holding[seen]], pa.int64()),
            "length": pa.array([length, *[0] * len(seen)], pa.int64())})

    counted = (docs.mapInArrow(count, "term long, n long, length long")
               .groupBy("term").agg(F.sum("n"), F.sum("length")).collect())
    totals = next(((n, length) for term, n, length in counted if term == _TOTALS), (0, 0))
    n_docs, length = totals
    holding = np.zeros(len(index.terms), np.int64)
    for term, n, _ in counted:
        if term != _TOTALS:
            holding[term] = n
    weight = term_weights(n_docs, holding)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(items), k)
        for batch in batches:
            for ids, texts in _chunks(batch, len(items)):
                doc, term, tf, sizes = index.count(texts)
                damping = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // max(length, 1)
                value = weight[term] * (SCALE * tf // (1000 * tf + 12 * damping[doc]))
                best.offer(index.scores(doc, term, value, len(texts)), ids)
        found = list(zip(*best.rows())) or [(), (), ()]
        yield pa.RecordBatch.from_pydict({
            "item_id": pa.array([items[i].item_id for i in found[0]], pa.int64()),
            **{name: pa.array(column, pa.int64()) for name, column in zip(("item", "doc_id", "score"), found)}})

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (docs.mapInArrow(search, "item_id long, item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of bounded size; only one block is held at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row.text) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``; other
    columns are ignored.  Returns ``item_id, rank, doc_id, score``, fewer than ``k`` rows where
    fewer documents share a term with the item.  Equal scores go by smaller ``doc_id``.

    The score sums, over the item's terms with repeats, the term's weight times its damped
    count in the document (a BM25 in whole numbers), with statistics of all documents.  Null and
    empty texts hold no terms and never appear.  A document listed twice can rank twice; one with
    a null id ranks after its equals.  An item listed twice with the same text counts once; with
    different texts each is ranked on its own under the shared id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text")).where("text is not null")
    wanted = (items.select(F.col("item_id").cast("long"), F.encode("text", "UTF-8").alias("text"))
              .where("text is not null").distinct())
    root, schema = fresh_dir(spark, "ranked-search"), "item_id long, rank int, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for number, block in enumerate(_blocks(wanted)):
        # Written at once, so that the next block's index takes this one's place.
        _search_block(texts, block, k).write.parquet(f"{root}/block={number}")
        found = spark.read.schema(schema).parquet(f"{root}/*")
    return found
