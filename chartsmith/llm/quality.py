"""Text quality scores from supervised subword embeddings.

A document is the average of learned vectors of its hashed words, word pairs and character
n-grams; a softmax over that average gives the probability of each label.  The vectors are
trained by stochastic gradient descent in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import (chunked, encode_all, flat, packed, runs_of, sums_between,
                                        word_hashes)

BINS = 1 << 16
TRAINING_ROWS = 6000
DIMENSIONS = 8
EPOCHS = 8
BATCH = 32
LEARNING_RATE = 0.5

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class _Features:
    """Hashed features of a run of texts.

    ``trigram`` has a bin for every byte (text ``i`` owns [start[i], stop[i])); ``word`` and
    ``pair`` have one for every word, whose text is ``doc``.  A pair is a word with the one
    before it; a word repeated at once forms a pair of one kind, whatever the word is.
    """

    def __init__(self, texts: list[bytes]):
        data, self.start = flat(texts)
        self.stop = self.start + np.array([len(t) for t in texts], np.int64)
        self.trigram = ((packed(data, 4) & np.uint32(0xFFFFFF)) * np.uint32(2654435761)) >> np.uint32(16)
        begin, end = runs_of(~_BLANK[data])
        self.doc = np.searchsorted(self.start, begin, side="right") - 1
        word = word_hashes(data, begin, end, distinct=False)
        before = np.roll(word, 1)
        if len(word):
            before[np.flatnonzero(np.diff(self.doc, prepend=-1))] = 0
        pair = np.where(before == word, np.uint64(7), before * np.uint64(3) + word)
        self.word = (word >> np.uint64(48)).astype(np.int64)
        self.pair = (pair * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64)
        self.count = self.stop - self.start + 2 * np.bincount(self.doc, minlength=len(texts))

    def mean(self, weight: np.ndarray) -> np.ndarray:
        """Average weight of each text's features (0 if it has none)."""
        total = sums_between(weight[self.trigram], self.start, self.stop)
        total += np.bincount(self.doc, weight[self.word] + weight[self.pair], len(self.start))
        return total / np.maximum(self.count, 1)

    def of(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct bins of text ``i`` with their share of its features."""
        mine = slice(*np.searchsorted(self.doc, [i, i + 1]))
        bins, n = np.unique(np.concatenate([self.trigram[self.start[i]:self.stop[i]], self.word[mine],
                                            self.pair[mine]]), return_counts=True)
        return bins.astype(np.int64), n / max(self.count[i], 1)


def _train(rows: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Weight of each bin and the bias, from rows of ``text`` and a 0/1 ``label``.

    Only the difference of the two outputs of a two-way softmax matters, so the trained
    vectors fold into one number for each bin.
    """
    texts, label = encode_all(rows["text"]), rows["label"].to_numpy(np.float64)
    found = [made.of(i) for a, b in chunked(map(len, texts)) for made in [_Features(texts[a:b])] for i in range(b - a)]
    rng = np.random.default_rng(17)
    vectors = rng.uniform(-0.5, 0.5, (BINS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = EPOCHS * -(-len(found) // BATCH)
    done = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(found))
        for at in range(0, len(order), BATCH):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            batch = order[at:at + BATCH]
            sizes = np.array([len(found[i][0]) for i in batch])
            bins = np.concatenate([found[i][0] for i in batch])
            share = np.concatenate([found[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), sizes)
            hidden = np.stack([np.bincount(row, share * vectors[bins, d], len(batch)) for d in range(DIMENSIONS)], 1)
            score = hidden @ output + bias
            prob = np.exp(score - score.max(axis=1, keepdims=True))
            prob /= prob.sum(axis=1, keepdims=True)
            prob[np.arange(len(batch)), label[batch].astype(int)] -= 1
            back = prob @ output.T
            output -= rate * hidden.T @ prob
            bias -= rate * prob.mean(axis=0)
            touched, place = np.unique(bins, return_inverse=True)
            step = np.stack([np.bincount(place, share * back[row, d], len(touched)) for d in range(DIMENSIONS)], 1)
            vectors[touched] -= rate * 30.0 * step
    return (vectors @ (output[:, 1] - output[:, 0])), float(bias[1] - bias[0])


class QualityModel:
    """Weight of each feature bin and the bias; scores are probabilities of label 1."""

    def __init__(self, weight: np.ndarray, bias: float):
        self.weight, self.bias = weight.astype(np.float32), bias

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(_Features(texts).mean(self.weight) + self.bias, -500, 500)))


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "label",
                      order: str | None = None, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on about ``training_rows`` whole labelled texts (all, if there are fewer).

    The sample is drawn by a hash of the column ``order`` (by default the text), so reruns
    agree; one task trains on it.  Null texts count as empty, rows with a null label are
    left out, and without any labelled row every score is 0.5.
    """
    known = labelled.where(F.col(label).isNotNull()).select(
        F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("label"),
        (F.xxhash64(F.col(order or text)).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)).alias("draw"))
    n = known.count()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"text": [], "label": []})])
        if len(rows):
            rows = rows.sort_values(["draw", "text"], kind="stable").reset_index(drop=True)
            weight, bias = _train(rows)
            yield pd.DataFrame({"weight": [weight.astype("<f4").tobytes()], "bias": [bias]})

    model = (known.where(F.col("draw") <= min(1.0, training_rows / max(n, 1))).repartition(1)
             .mapInPandas(train, "weight binary, bias double").collect())
    if not model:
        return QualityModel(np.zeros(BINS), 0.0)
    return QualityModel(np.frombuffer(model[0]["weight"], "<f4"), model[0]["bias"])


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text is of good quality, 0 to 1.

    Null and empty texts get the model's base rate; repeated rows are scored alike.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = encode_all(batch["text"])
            parts = [model.score(texts[a:b]) for a, b in chunked(map(len, texts))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate(parts) if parts else []})

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(score, f"doc_id {kind}, score double"))
