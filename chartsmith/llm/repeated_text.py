"""Remove byte strings that an earlier document also holds.

Any string of the given length holds an anchor: the smallest hashed gram in it, which is the
same wherever the string occurs.  Grams that are anchors in several documents are found
first; the text around those meets by gram, and there every string through the anchor is
compared with the same string of the other documents.  So a string counts as repeated if and
only if it occurs in a document with a smaller id (but for chance collisions of 64-bit
hashes), and text that occurs once is never moved between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsmith.llm.array_exchange import Outbox, by_document, home, restored, together
from chartsmith.llm.text_arrays import chunked, encode_all, flat, packed, runs_of
from chartsmith.session import shared_dir

LENGTH = 50
GRAM = 20
REACH = LENGTH - GRAM  # bytes of a string that can lie on either side of its anchor
AROUND = 2 * REACH + GRAM
OUTSIDE = 0xFF  # never part of UTF-8
BLOCK_ROWS = 1 << 14
KEY_BITS = np.uint64(40)
KEY_MASK = np.uint64((1 << 40) - 1)


def _slid(values: np.ndarray, smaller, width: int) -> np.ndarray:
    """The minimum (or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = smaller(values[:-step], values[step:])
        done += step
    return values


def _anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The flat text, where each text starts, and place, 64-bit hash and text of every anchor."""
    data, starts = flat(texts, LENGTH, bytes([OUTSIDE]))
    eight, n = packed(data, 8), len(data) - GRAM + 1
    gram = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    gram ^= eight[8:n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    gram ^= gram >> np.uint64(31)
    gram += eight[GRAM - 8:n + GRAM - 8] * np.uint64(0x165667B19E3779F9)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    rank = (gram >> np.uint64(32)).astype(np.uint32)
    least = _slid(rank, np.minimum, REACH + 1)
    edge = np.zeros(REACH, np.uint32)
    place = np.flatnonzero(_slid(np.concatenate([edge, least, edge]), np.maximum, REACH + 1) == rank)
    doc = np.searchsorted(starts, place, side="right") - 1
    size = np.array([len(t) for t in texts], np.int64)
    whole = (doc >= 0) & (place + GRAM <= starts[doc] + size[doc]) & (size[doc] >= LENGTH)
    place, doc = place[whole], doc[whole]
    return data, starts, place, gram[place], doc


def _part(gram: np.ndarray, parts: int) -> np.ndarray:
    """Parts of even size: anchors have small hashes, so their bits are mixed once more."""
    return ((gram * np.uint64(0xD6E8FEB86659FD93) >> KEY_BITS) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)


def _five_bytes(key: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(key.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :5]


def _from_five(data: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :5] = data
    return wide.view("<u8").ravel()


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of rows with their texts as bytes, a bounded amount at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
    for a, b in chunked(sizes.to_pylist()):
        yield a, b, encode_all(batch.column("text").slice(a, b - a).to_pylist())


def _shared_grams(texts: DataFrame, parts: int) -> DataFrame:
    """``doc_id, grams``: keys of anchors that are anchors in another document too."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(parts, ["grams", "ids"])
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, _, content in _chunks(batch):
                _, _, _, gram, doc = _anchors(content)
                yield from out.add(_part(gram, parts), _five_bytes(gram & KEY_MASK), ids[a + doc])
        yield from out.flush()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        key, ids = _from_five(restored(rows["grams"], "u1", 5)), restored(rows["ids"], "<i8")
        order = np.argsort(key, kind="stable")
        key, ids = key[order], ids[order]
        first = np.flatnonzero(np.diff(key, prepend=key[:1] ^ np.uint64(1)))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
        shared = (np.bincount(group, ids != ids[first][group], len(first)) > 0)[group]
        out = Outbox(parts, ["ids", "grams"])
        yield from out.add(home(ids[shared], parts), ids[shared], _five_bytes(key[shared]))
        yield from out.flush()

    sent = texts.mapInArrow(send, "part int, grams binary, ids binary")
    found = together(sent, parts).mapInArrow(find, "part int, ids binary, grams binary")
    return by_document(found, parts, {"grams": 5})


_TABLE = np.random.default_rng(5).integers(0, 1 << 64, (AROUND, 256), np.uint64, endpoint=False)


def _least_of_equals(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the smallest id that has it, and the places of those ids."""
    order = np.lexsort((ids, values))
    first = np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] ^ np.uint64(1)))
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(ids[order][first], np.diff(np.append(first, len(order))))
    return least, order[first]


def _held_earlier(around: np.ndarray, ids: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Which strings through the anchors also stand around one of a smaller id."""
    total = np.zeros((len(around), AROUND + 1), np.uint64)
    np.cumsum(_TABLE[np.arange(AROUND), around], axis=1, out=total[:, 1:])
    row, bit = np.nonzero(possible)
    least, _ = _least_of_equals(total[row, bit + LENGTH] - total[row, bit], ids[row])
    found = np.zeros(possible.shape, bool)
    found[row, bit] = least < ids[row]
    return found


def _repeated(around: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For the text around each anchor, which of the strings through it an earlier document holds.

    Bit ``i`` of the result stands for the string that starts at byte ``i``.  Texts that are
    equal all around need no closer look: all but the earliest repeat it.
    """
    inside = around != OUTSIDE
    left, right = inside[:, :REACH].argmax(axis=1), inside[:, :LENGTH - 1:-1].argmax(axis=1)
    left = np.where(inside[:, :REACH].any(axis=1), left, REACH)
    right = np.where(inside[:, LENGTH:].any(axis=1), right, REACH)
    bits = np.arange(REACH + 1)
    possible = (bits >= left[:, None]) & (bits <= REACH - right[:, None])
    columns = np.arange(AROUND)
    whole = np.empty(len(around), np.uint64)
    for a in range(0, len(around), 8192):
        whole[a:a + 8192] = _TABLE[columns, around[a:a + 8192]].sum(axis=1, dtype=np.uint64)
    earliest, own = _least_of_equals(whole, ids)
    repeated = possible & (ids > earliest)[:, None]
    # What is left are the earliest documents of each surrounding; one row each will do.
    anchor = _TABLE[columns[REACH:LENGTH], around[own, REACH:LENGTH]].sum(axis=1, dtype=np.uint64)
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    own, group = own[size[group] > 1], group[size[group] > 1]
    own = own[np.argsort(group, kind="stable")]
    found = np.zeros((len(own), REACH + 1), bool)
    ends = np.concatenate([[0], np.cumsum(size[size > 1])])
    for a, b in chunked(np.diff(ends).tolist(), BLOCK_ROWS):  # whole groups at a time
        some = own[ends[a]:ends[b]]
        found[ends[a]:ends[b]] = _held_earlier(around[some], ids[some], possible[some])
    # The same surrounding may occur several times in its earliest document.
    by_whole = np.argsort(whole[own])
    at = np.searchsorted(whole[own][by_whole], whole)
    at = by_whole[np.minimum(at, max(len(own) - 1, 0))] if len(own) else at
    if len(own):
        again = (whole[own][at] == whole) & (ids == earliest)
        repeated[again] |= found[at[again]]
    return repeated


def _repeats(texts: DataFrame, grams: DataFrame, parts: int) -> DataFrame:
    """``doc_id, places, strings``: anchors with the repeated strings through them, as bits."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(parts, ["around", "ids", "places"])
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, b, content in _chunks(batch):
                data, starts, place, gram, doc = _anchors(content)
                lists = batch.column("grams").slice(a, b - a).to_pylist()
                wanted = _from_five(np.frombuffer(b"".join(lists), np.uint8).reshape(-1, 5))
                owner = np.repeat(np.arange(b - a, dtype=np.uint64), [len(x) // 5 for x in lists])
                hit = np.isin(doc.astype(np.uint64) << KEY_BITS | gram & KEY_MASK, owner << KEY_BITS | wanted)
                place, gram, doc = place[hit], gram[hit], doc[hit]
                around = np.lib.stride_tricks.sliding_window_view(data, AROUND)[place - REACH]
                yield from out.add(_part(gram, parts), around, ids[a + doc], (place - starts[doc]).astype("<i8"))
        yield from out.flush()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        ids, places = restored(rows["ids"], "<i8"), restored(rows["places"], "<i8")
        repeated = _repeated(restored(rows["around"], "u1", AROUND), ids)
        hit = repeated.any(axis=1)
        bits = np.packbits(repeated[hit], axis=1, bitorder="little")
        out = Outbox(parts, ["ids", "places", "strings"])
        yield from out.add(home(ids[hit], parts), ids[hit], places[hit], bits)
        yield from out.flush()

    # A hash join builds on the small side, so the texts need no sort.
    marked = texts.join(grams.hint("shuffle_hash"), "doc_id")
    sent = marked.mapInArrow(send, "part int, around binary, ids binary, places binary")
    found = together(sent, parts).mapInArrow(find, "part int, ids binary, places binary, strings binary")
    return by_document(found, parts, {"places": 8, "strings": 4})


def _later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose whole text an earlier document has."""
    known = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("whole"))
    first = (known.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where(F.col("first") < F.col("last")))
    return known.join(first, "whole").where(F.col("doc_id") > F.col("first")).select("doc_id").distinct()


def _removed(text: bytes, places: bytes, strings: bytes) -> np.ndarray:
    """Which bytes of a text the repeated strings cover."""
    place, bits = np.frombuffer(places, "<i8"), np.frombuffer(strings, "<u4")
    row, start = np.nonzero(bits[:, None] >> np.arange(REACH + 1, dtype=np.uint32) & np.uint32(1))
    edges = np.zeros(len(text) + 1, np.int64)
    start = place[row] - REACH + start
    np.add.at(edges, start, 1)
    np.add.at(edges, start + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a 50-byte string that a document with a smaller id holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, unless ``with_text`` is
    off, the kept ``text`` without characters of which only a part is left.  Strings are
    compared as they are in the input.  A null text is empty.  A document without an id is
    returned whole and counts for no other; rows that repeat an id must repeat its text and
    are answered alike.  Ids must be integers.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The same plain selection below both joins, so that Spark shuffles the texts only once.
    plain = doc_id == "doc_id" and docs.schema[doc_id].dataType.typeName() == "long"
    rows = docs.select(F.col("doc_id") if plain else F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.where(F.col("doc_id").isNotNull())
    shared_dir(docs.sparkSession)
    copies = _later_copies(texts).checkpoint()
    grams = _shared_grams(texts, parts).join(copies, "doc_id", "left_anti")
    found = (_repeats(texts, grams, parts).withColumn("copy", F.lit(False))
             .unionByName(copies.select("doc_id", F.lit(True).alias("copy")), allowMissingColumns=True))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["text"] * with_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        for batch in batches:
            for a, b, content in _chunks(batch):
                some = batch.slice(a, b - a)
                out = []
                for key, whole, places, strings, copy in zip(
                        some.column("doc_id").to_pylist(), content, some.column("places").to_pylist(),
                        some.column("strings").to_pylist(), some.column("copy").to_pylist()):
                    kept, removed, spans = whole, 0, 0
                    if copy and len(whole) >= LENGTH:
                        kept, removed, spans = b"", len(whole), 1
                    elif places and not copy:
                        gone = _removed(whole, places, strings)
                        kept = np.frombuffer(whole, np.uint8)[~gone].tobytes()
                        removed, spans = int(gone.sum()), len(runs_of(gone)[0])
                    out.append((key, len(whole), removed, spans, hashlib.sha256(kept).hexdigest(),
                                kept.decode("utf-8", "ignore")))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(zip(*out), kinds, names)], names=names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("places", "strings", "copy")]
    return texts.join(found.hint("shuffle_hash"), "doc_id", "left").unionByName(
        rows.where(F.col("doc_id").isNull()).select("*", *nothing)).mapInArrow(cut, schema)
