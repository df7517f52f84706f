"""Near-duplicate documents by order MinHash.

A document is the sequence of its five-word shingles, each labelled with how often it has
occurred before.  A sketch keeps the shingles with the smallest hashes in the order of the
text, so texts share it if they share the shingles and their order.  Every document is
compared with the most typical of those it has a sketch in common with, by a banded
alignment of shingles; linked documents form a class.  Those still apart are then compared
with a few hubs of each group of documents with a sketch in common.

That finds most classes cheaply, but not every link.  The links between different classes
are then found exactly.  Similar texts have several of their smallest shingles in common,
which leaves few texts to look at; of these, two similar ones always share one of their
rarest shingles, so all texts of different classes that do are aligned as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import chunked, encode_all, flat, runs_of, scrambled, word_hashes
from chartsmith.operators.graph import connected_components
from chartsmith.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
KEPT = 2  # shingles in a sketch
LEVELS = (2, 3, 5)  # sketches in a row that make up one key
DRAWN_HUBS = 1
BROADCAST_PAIRS = 1_000_000  # pairs up to which the ids of their texts, twice as many at most, go to every task
BIT_WORDS = 16  # 64-bit words of a text's bit set
SPARE = 0.1  # share of a text's shingles compared beyond those that similar texts may differ in

_WORD_BYTE = np.zeros(256, bool)
for _first, _last in (b"09", b"az"):
    _WORD_BYTE[_first:_last + 1] = True
_WORD_BYTE[128:] = True
_PLACE = np.uint64((1 << 26) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of all (lower-case) texts in a row, and their number in each.

    Words are runs of letters and digits.  A text of one to four words is one shingle.
    """
    data, starts = flat(texts)
    begin, end = runs_of(_WORD_BYTE[data])
    word = word_hashes(data, begin, end)
    doc = np.searchsorted(starts, begin, side="right") - 1
    words = np.bincount(doc, minlength=len(texts))
    n = len(word)
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
    owner = np.concatenate([doc, np.full(SHINGLE_WORDS, -1)])
    value = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):  # words of the next text count as none
        value = value * _STEP + np.where(owner[i:i + n] == doc, padded[i:i + n], np.uint64(0))
    counts = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    first = np.cumsum(words) - words
    value = value[np.arange(n) - first[doc] < counts[doc]] if n else value
    doc = np.repeat(np.arange(len(texts)), counts)
    value = scrambled(value)
    order = np.lexsort((value, doc))
    new = np.ones(len(value), bool)
    new[1:] = (value[order][1:] != value[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    since = np.arange(len(value)) - np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
    label = np.empty(len(value), np.uint64)
    label[order] = since.astype(np.uint64)
    return scrambled(value + label * _STEP), counts


def sketches(value: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` order-keeping sketches of every text that has a shingle."""
    counts = counts[counts > 0]
    start = np.cumsum(counts) - counts
    place = np.arange(len(value), dtype=np.uint64)
    out = np.empty((len(counts), SKETCHES), np.uint64)
    for i in range(SKETCHES):
        mixed = (value ^ np.uint64(i * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _STEP & ~_PLACE | place
        kept = np.empty((len(counts), KEPT), np.uint64)
        for j in range(KEPT):  # a text with fewer shingles repeats its last
            least = np.minimum.reduceat(mixed, start)
            kept[:, j] = np.where(least == np.uint64(2**64 - 1), kept[:, j - 1], least & _PLACE)
            mixed[kept[:, j].astype(np.int64)] = 2**64 - 1
        kept.sort(axis=1)
        key = np.full(len(counts), i, np.uint64)
        for j in range(KEPT):
            key = scrambled(key * _STEP + value[kept[:, j].astype(np.int64)])
        out[:, i] = key
    return out


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of shingles that two texts have in common in the same order.

    Labelled shingles occur once in a text, so the best alignment is the longest run of
    matches that rises in both.  Matches further off the diagonal than a pair of the
    similarity ``least`` can drift lie outside the band.
    """
    shorter, longer = sorted((len(one), len(other)))
    if not shorter or shorter < least * longer:
        return float(not longer)
    _, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    band = longer - least / (1 + least) * (shorter + longer) + 1
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    matched = len(j)
    if (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (shorter + longer - matched)


def _whole(value: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of all shingles in order for every text, 0 for those without any."""
    whole = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        start = (np.cumsum(counts) - counts)[full]
        turn = np.arange(len(value)) - np.repeat(start, counts[full])
        # 1 is added so that no text with words equals one without.
        whole[full] = np.add.reduceat(scrambled(value + turn.astype(np.uint64)), start) | np.uint64(1)
    return whole


def bit_sets(value: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``BIT_WORDS`` integers for every text, with one bit set for each of its shingles.

    Two texts differ in at least as many shingles as their sets differ in bits.
    """
    bits = np.zeros((len(counts), BIT_WORDS), np.uint64)
    place = value % np.uint64(64 * BIT_WORDS)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(counts)), counts), (place >> np.uint64(6)).astype(np.int64)),
                     np.uint64(1) << (place & np.uint64(63)))
    return bits


def _described(texts: DataFrame) -> DataFrame:
    """``doc_id, whole, sketches, bits, size``: a hash of all shingles in order, sketches, bit set, number of shingles."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = encode_all(t.lower() if t else t for t in batch["text"])
            whole, keys = np.zeros(len(content), np.uint64), [[] for _ in content]
            bits, size = np.zeros((len(content), BIT_WORDS), np.uint64), np.zeros(len(content), np.int64)
            for a, b in chunked(map(len, content)):
                value, counts = shingles(content[a:b])
                whole[a:b], bits[a:b], size[a:b] = _whole(value, counts), bit_sets(value, counts), counts
                if len(value):
                    for at, row in zip(a + np.flatnonzero(counts), sketches(value, counts).view(np.int64)):
                        keys[at] = row
            yield pd.DataFrame({"doc_id": batch["doc_id"], "whole": whole.view(np.int64), "sketches": keys,
                                "bits": list(bits.view(np.int64)), "size": size})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(describe, f"doc_id {kind}, whole long, sketches array<long>, bits array<long>, size long")


def _grouped(distinct: DataFrame) -> DataFrame:
    """Texts that share a sketch with others, and how ``typical`` each is: how many texts it meets that way."""
    single = distinct.select("doc_id", F.posexplode("sketches").alias("_at", "_key"))
    common = single.groupBy("_at", "_key").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    typical = single.join(common, ["_at", "_key"]).groupBy("doc_id").agg(F.sum("_n").alias("typical"))
    return distinct.select("doc_id", "sketches").join(typical, "doc_id")


def _keyed(grouped: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """A row for every run of sketches, as many in a row as ``levels`` say, in place of ``sketches``."""
    keys = F.array(*[F.xxhash64(F.lit(width), F.lit(i), *[F.col("sketches")[(i + k) % SKETCHES] for k in range(width)])
                     for width in levels for i in range(SKETCHES)])
    return grouped.withColumn("_key", F.explode(keys)).drop("sketches")


def _centres(grouped: DataFrame) -> DataFrame:
    """``doc_id, hub``: every text with the most typical one of all that share a sketch with it."""
    keyed = _keyed(grouped, (1,))
    rank = F.struct("typical", "doc_id")
    centre = keyed.groupBy("_key").agg(F.max(rank).alias("_centre"), F.count("*").alias("_n")).where(F.col("_n") > 1)
    return (keyed.join(centre, "_key").groupBy("doc_id").agg(F.max("_centre").alias("_centre"))
            .select("doc_id", F.col("_centre.doc_id").alias("hub")).where("doc_id != hub"))


def _candidates(grouped: DataFrame) -> DataFrame:
    """``doc_id, hub``: every text with a few hubs of each group it is in, if their ``label`` differs.

    One hub is the most typical text, with which most others share sketches; the other is
    drawn by hash.  Groups share several sketches in a row, so that a text meets others
    closer to it than the centre.
    """
    keyed = _keyed(grouped, LEVELS)
    text = F.struct("doc_id", "label")
    drawn = [F.max_by(text, F.struct(F.xxhash64("_key", "doc_id", F.lit(i)), "doc_id")) for i in range(DRAWN_HUBS)]
    hubs = (keyed.groupBy("_key").agg(F.array_distinct(F.array(F.max_by(text, F.struct("typical", "doc_id")), *drawn)).alias("_hubs"),
                                      F.min("label").alias("_low"), F.max("label").alias("_high"))
            .where("_low != _high").select("_key", "_hubs"))
    return (keyed.join(hubs, "_key").select("doc_id", "label", F.explode("_hubs").alias("_hub")).where("label != _hub.label")
            .select(F.greatest("doc_id", "_hub.doc_id").alias("doc_id"), F.least("doc_id", "_hub.doc_id").alias("hub")).distinct())


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids`` to join with texts: sent to every task unless too many, so that the texts are not shuffled."""
    return F.broadcast(ids) if ids.count() <= 2 * BROADCAST_PAIRS else ids


def _least_common(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many shingles a text of ``size`` shingles has in common with any similar one, at least."""
    return np.ceil(similarity * size - 1e-6).astype(np.int64)


def _spare(size: np.ndarray) -> np.ndarray:
    return np.maximum(np.floor(SPARE * size), 1).astype(np.int64)


def smallest(value: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts and values of each text's smallest shingles, and how many of them any similar text has too.

    One more than the shingles that similar texts may differ in would be sure to hold a common
    one; as some are taken to spare, as many are common.  A partner can be shorter and spare less.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    value = value[np.lexsort((value, doc))]
    place = np.arange(len(value)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = _least_common(counts, similarity)
    kept = place < (counts - least + _spare(counts))[doc]
    return doc[kept], value[kept], _spare(least)


def _sharing(texts: DataFrame, similarity: float) -> DataFrame:
    """``whole`` of every text that has enough of its smallest shingles in common with other texts to be like one."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies give their shingles once a task
        for batch in batches:
            content = encode_all(t.lower() if t else t for t in batch["text"])
            for a, b in chunked(map(len, content)):
                value, counts = shingles(content[a:b])
                whole = _whole(value, counts)
                new = np.zeros(len(whole), bool)
                for i, text in enumerate(whole.tolist()):
                    new[i] = text not in seen
                    seen.add(text)
                doc, token, common = smallest(value[np.repeat(new, counts)], counts[new], similarity)
                yield pd.DataFrame({"token": token.view(np.int64), "whole": whole[new][doc].view(np.int64),
                                    "common": common[doc].astype(np.int32)})

    same = Window.partitionBy("token")
    return (texts.select("text").mapInPandas(cut, "token long, whole long, common int")
            .withColumn("_low", F.min("whole").over(same)).withColumn("_high", F.max("whole").over(same))
            .where("_low != _high").groupBy("token", "whole").agg(F.first("common").alias("common"))
            .groupBy("whole").agg(F.count("*").alias("_n"), F.first("common").alias("common")).where("_n >= common").select("whole"))


def _between_classes(texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, hub``: all pairs of texts in different classes that may be similar.

    ``classes(whole, id, label)`` has a row for every distinct text.  Most texts share too few
    shingles with any other to have a partner.  The shingles of the rest are counted and sorted
    by rarity; the first one that two texts have in common leaves at most the rest of either to
    be shared, and pairs for which that is too little are left out.
    """
    sharing = classes.join(_sharing(texts, similarity), "whole").select(F.col("id").alias("doc_id"), "whole", "label").checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = encode_all(t.lower() if t else t for t in batch["text"])
            for a, b in chunked(map(len, content)):
                value, counts = shingles(content[a:b])
                part = batch.iloc[a:b]
                # Other texts can have the same id.
                own = _whole(value, counts).view(np.int64) == part["whole"].to_numpy()
                rows = np.repeat(np.arange(b - a), counts * own)
                yield pd.DataFrame({"token": value[np.repeat(own, counts)].view(np.int64), "id": part["doc_id"].to_numpy()[rows],
                                    "label": part["label"].to_numpy()[rows], "size": counts[rows].astype(np.int32)})

    same = Window.partitionBy("token")
    kind = texts.schema["doc_id"].dataType.simpleString()
    counted = (texts.join(sent_if_few(sharing), "doc_id").select("doc_id", "text", "whole", "label")
               .mapInPandas(cut, f"token long, id {kind}, label {kind}, size int")
               .withColumn("_n", F.count("*").over(same))
               .withColumn("_low", F.min("label").over(same)).withColumn("_high", F.max("label").over(same))
               .where("_low != _high").groupBy("token", "id").agg(*[F.first(c).alias(c) for c in ("label", "size", "_n")]))
    # Shingles of one class only come first: they are not shared with any other.
    shared = (counted.withColumn("rest", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("_n"), "token")))
              .where(F.col("rest") >= similarity * F.col("size") - 1e-6).select("token", "id", "label", "rest", "size").checkpoint())
    # Only texts outside a shingle's largest class look for partners, so that class is never paired with itself.
    largest = (shared.groupBy("token", "label").agg(F.count("*").alias("_n")).groupBy("token")
               .agg(F.max_by("label", F.struct("_n", "label")).alias("_largest"), F.count("*").alias("_classes"))
               .where("_classes > 1").drop("_classes"))
    all_texts = shared.join(largest, "token").withColumn("_in", F.col("label") == F.col("_largest")).drop("_largest")
    one, other = all_texts.where("not _in").alias("one"), all_texts.alias("other")
    enough = (F.least("one.rest", "other.rest") * (1 + similarity)
              >= similarity * (F.col("one.size") + F.col("other.size")) - 1e-6)
    pairs = one.join(other, (F.col("one.token") == F.col("other.token")) & (F.col("one.label") != F.col("other.label"))
                     & (F.col("other._in") | (F.col("one.id") < F.col("other.id"))) & enough)
    return pairs.select(F.greatest("one.id", "other.id").alias("doc_id"), F.least("one.id", "other.id").alias("hub")).distinct()


def _close_enough(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(doc_id, hub)`` whose bit sets differ no more than those of similar texts can."""
    one, other = (distinct.select(F.col("doc_id").alias(end), F.struct("bits", "size").alias(name))
                  for end, name in (("doc_id", "_one"), ("hub", "_other")))
    apart = sum((F.bit_count(F.col("_one.bits")[i].bitwiseXOR(F.col("_other.bits")[i])) for i in range(BIT_WORDS)), F.lit(0))
    most = (F.col("_one.size") + F.col("_other.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return pairs.join(one, "doc_id").join(other, "hub").where(apart <= most).select("doc_id", "hub")


def _links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``src, dst``: the pairs ``(doc_id, hub)`` whose texts align to ``similarity`` or more."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A hub stands in many rows; each text is cut once.
            place, distinct = pd.factorize(pd.concat([batch["one"], batch["other"]]))
            content, parts = encode_all(t.lower() for t in distinct), []
            for a, b in chunked(map(len, content)):
                value, counts = shingles(content[a:b])
                parts += np.split(value, np.cumsum(counts)[:-1])
            keep = [aligned_similarity(parts[i], parts[j], similarity) >= similarity
                    for i, j in zip(place[:len(batch)], place[len(batch):])]
            yield batch.loc[keep, ["src", "dst"]]

    kind = texts.schema["doc_id"].dataType.simpleString()
    wanted = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:  # most texts have no partner and need not be shuffled to find that out
        wanted = F.broadcast(wanted)
    # Texts travel as they are: compressed they take half the room of their shingles.
    found = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    one, other = (found.select(F.col("doc_id").alias(end), F.col("text").alias(name)) for end, name in (("src", "one"), ("dst", "other")))
    return (pairs.select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).join(one, "src").join(other, "dst")
            .mapInPandas(measure, f"src {kind}, dst {kind}"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id``: the smallest id among each document's near-duplicates.

    Two texts are linked if their five-word shingles align to ``similarity`` or more; case
    and punctuation don't count.  Texts with the same words are always in one class, null
    and empty ones included.  Rows without an id are left out; repeated rows are answered
    alike.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = _described(texts).checkpoint()
    distinct = described.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches"),
                                              F.first("bits").alias("bits"), F.first("size").alias("size"))
    distinct = distinct.checkpoint()
    nodes = distinct.select("whole", F.col("doc_id").alias("id"))
    grouped = _grouped(distinct.where(F.size("sketches") > 0)).checkpoint()
    # Texts that join the centre of their group need not be compared with one another.
    around = connected_components(nodes, _links(texts, _centres(grouped).checkpoint(), similarity)).checkpoint()
    pairs = _candidates(grouped.join(around.withColumnRenamed("id", "doc_id"), "doc_id")).checkpoint()
    links = _links(texts, pairs, similarity).unionByName(around.select(F.col("id").alias("src"), F.col("label").alias("dst")))
    classes = nodes.join(connected_components(nodes, links), "id").checkpoint()
    pairs = _close_enough(_between_classes(texts, classes, similarity), distinct, similarity).checkpoint()
    label = [classes.select(F.col("id").alias(end), F.col("label").alias(f"_{end}")) for end in ("src", "dst")]
    links = (_links(texts, pairs, similarity).join(label[0], "src").join(label[1], "dst")
             .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    merged = connected_components(classes.select(F.col("label").alias("id")), links)
    named = (classes.select("whole", F.col("label").alias("id")).join(merged, "id")
             .select("whole", F.col("label").alias("class_id")))
    return described.select("doc_id", "whole").join(named, "whole").select("doc_id", "class_id")
