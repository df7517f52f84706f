"""Group spelling variants through pairs of trie nodes.

All words stand in two tries, one of the words as written and one of the reversed words.  A
place in a word then has two nodes: what stands before it and what follows.  Leaving out one
letter joins the node before it with the node after it.  Words that share such a pair differ in
that letter only, and a word whose own neighbouring nodes form the pair lacks it.  So equal
pairs of integers give exactly the words one edit apart, without comparing words.

Nodes are numbered by a 64-bit mix of the path to them, which every task computes alike; two
different pairs get the same numbers with a chance of one in 2**128.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import scrambled
from chartsmith.operators.ordering import with_row_index
from chartsmith.session import fresh_dir

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
FORM_FACTOR = 10
DROP_ONE_IN = 31
KEPT_WORDS = 1 << 18
PAIR_LETTERS = 1 << 18


def _words_of(doc_id: object, text: str, run_of_letters: re.Pattern[bytes]) -> Iterator[tuple[bytes, int]]:
    """The distinct words of a text in Latin-1, lower-cased, with their occurrences.

    One word in ``DROP_ONE_IN``, told by a checksum of document and word, loses a letter: the
    same one wherever it stands in the document.
    """
    seed = zlib.crc32(f"{doc_id}:".encode())
    # Every letter that counts is one byte in Latin-1; others become a question mark.
    for word, n in Counter(run_of_letters.findall(text.encode("latin-1", "replace").lower())).items():
        chosen = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
        if chosen % DROP_ONE_IN == 0:
            at = chosen % len(word)
            word = word[:at] + word[at + 1:]
        yield word, n


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least ``min_letters`` letters in ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run_of_letters, found = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters), Counter()

        def rows() -> pd.DataFrame:
            kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
            return pd.DataFrame(kept, columns=["word", "n"]).astype({"n": "int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, n in _words_of(doc_id, text, run_of_letters):
                    found[word] += n
                if len(found) >= KEPT_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    texts = docs.select(F.col("doc_id").cast("string"), "text").where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_numbers(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The trie node reached after each letter of each word, words flat in one array."""
    nodes = np.zeros(len(letters), np.uint64)
    order = np.argsort(-sizes, kind="stable")
    starts, depth = starts[order], np.zeros(len(order), np.uint64)
    longer = len(order) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), side="right")
    for at, active in enumerate(longer):
        depth = scrambled((depth[:active] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + letters[starts[:active] + at])
        nodes[starts[:active] + at] = depth
    return nodes


def node_pairs(words: pd.Series) -> pd.DataFrame:
    """The node pairs of every word: ``row`` (its place in ``words``), ``before``, ``after``, ``gap``.

    ``gap`` is 0 where the pair meets between two letters, so that nothing is left out, and 1
    or 2 where it skips a letter; 2 marks skips that give the same shorter word as an earlier
    skip, as either l of "hello" does.
    """
    parts = [w.encode("utf-32-le") for w in words]
    sizes = np.array([len(p) // 4 for p in parts], np.int64)
    letters = np.frombuffer(b"".join(parts), "<u4").astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(letters)) - starts[row]
    mirrored = starts[row] + sizes[row] - 1 - place
    forward, backward = node_numbers(letters, starts, sizes), node_numbers(letters[mirrored], starts, sizes)[mirrored]
    # Node before each letter and from each letter on; node 0 is the root of either trie.
    first, last = place == 0, place == sizes[row] - 1
    before = np.where(first, np.uint64(0), np.roll(forward, 1))
    beyond = np.where(last, np.uint64(0), np.roll(backward, -1))
    again = ~first & (letters == np.roll(letters, 1))
    return pd.DataFrame({
        "row": np.concatenate([row, row, np.arange(len(sizes))]),
        "before": np.concatenate([before, before, forward[starts + sizes - 1]]).view(np.int64),
        "after": np.concatenate([beyond, backward, np.zeros(len(sizes), np.uint64)]).view(np.int64),
        "gap": np.concatenate([1 + again, np.zeros(len(row) + len(sizes), np.int64)]).astype(np.int32)})


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (``id``, ``word``, ``n``) with near words: how many there are
    (``n_near``) and the most frequent one (``best``: ``n`` and ``id``; ties to the smaller id).

    Near words differ by one inserted, deleted or replaced letter.  Words must be distinct and
    not empty.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.cumsum(batch["word"].str.len().to_numpy()) // PAIR_LETTERS
            for _, rows in batch.groupby(block):
                pairs = node_pairs(rows["word"])
                at = pairs.pop("row").to_numpy()
                yield pairs.assign(id=rows["id"].to_numpy()[at], n=rows["n"].to_numpy()[at])

    def best(entries: Column) -> Column:
        return F.array_max(F.transform(entries, lambda e: e["rank"]))

    pairs = words.mapInPandas(spread, "before long, after long, gap int, id long, n long")
    # At most one word has the pair without a gap, and for each letter one word with a gap.
    groups = (pairs.groupBy("before", "after")
              .agg(F.collect_list(F.struct("gap", "id", F.struct("n", F.negative("id").alias("id")).alias("rank")))
                   .alias("all")).where(F.size("all") > 1))
    own = F.col("own")
    near = F.filter("all", lambda e: (e["id"] != own["id"]) & F.when(own["gap"] == 0, e["gap"] == 1).otherwise(
        (e["gap"] > 0) | (own["gap"] == 1)))
    found = groups.select("all", F.explode("all").alias("own")).select(own["id"].alias("id"), near.alias("near"))
    return found.where(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(best(F.col("near"))).alias("best"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (``doc_id``, ``text``; others are ignored) with its usual spelling.

    Words are runs of at least ``MIN_LETTERS`` Latin letters that occur at least
    ``MIN_OCCURRENCES`` times.  Returns for each ``word``

    * ``n`` its occurrences, ``n_near`` the number of words one edit away;
    * ``form`` the most frequent of them (ties to the first in code-point order) and ``form_n``
      its occurrences, if it is ``FORM_FACTOR`` times as frequent as the word, else null;
    * ``root`` the last word when forms are followed from one to the next.

    Null and empty texts hold no words; a row listed twice counts twice.
    """
    spark = docs.sparkSession
    words = with_row_index(count_words(docs).where(F.col("n") >= MIN_OCCURRENCES), ["word"], "id")
    near = words.join(near_words(words), "id", "left")
    usual = F.when(F.col("best.n") >= FORM_FACTOR * F.col("n"), -F.col("best.id"))
    path = fresh_dir(spark, "near-words")
    (near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("form_id"))
     .write.parquet(path))
    near = spark.read.parquet(path)

    # A form is so much more frequent that few can follow each other.
    most = near.agg(F.max("n")).first()[0] or MIN_OCCURRENCES
    steps = int(math.log(most / MIN_OCCURRENCES, FORM_FACTOR) + 1e-9)
    links = near.where("form_id is not null").select("id", "form_id")
    ends = links.withColumnRenamed("form_id", "root_id")
    for _ in range(steps - 1):
        onward = links.select(F.col("id").alias("root_id"), F.col("form_id").alias("next_id"))
        ends = ends.join(onward, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"))

    def named(prefix: str) -> DataFrame:
        return near.select(F.col("id").alias(f"{prefix}_id"), F.col("word").alias(prefix), F.col("n").alias(f"{prefix}_n"))

    found = (links.join(ends, "id").join(named("form"), "form_id").join(named("root"), "root_id")
             .select("id", "form", "form_n", "root"))
    return near.join(found, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
