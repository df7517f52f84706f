"""Language identification for documents that may mix languages.

Each word of a document is drawn from one of the known languages; its likelihood under a
language comes from that language's character n-grams.  Expectation-maximisation finds the
proportions of the languages in each document, and the set of languages is the one with
the best likelihood after a penalty for every language in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import chunked, encode_all, flat, packed, runs_of, sums_between

UNDETERMINED = "und"
BINS = 1 << 16
EM_ROUNDS = 8

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 4-byte grams at every position, and the words: gram range and document.

    A word's grams start one byte before it, so they hold its edges.
    """
    data, starts = flat(texts)
    letter = _LETTER[data]
    data = np.where(letter, data, np.uint8(32))
    begin, end = runs_of(letter)
    bins = (packed(data, 4) * np.uint32(2654435761)) >> np.uint32(16)
    doc = np.searchsorted(starts, begin, side="right") - 1
    return bins, begin - 1, np.maximum(end - 2, begin), doc


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            mine = counts.setdefault(lang, np.zeros(BINS, np.int64))
            texts = encode_all(t.lower() for t in rows["text"])
            for a, b in chunked(map(len, texts)):
                bins, first, last, _ = _grams(texts[a:b])
                inside = np.zeros(len(bins) + 1, np.int8)
                np.add.at(inside, first, 1)
                np.add.at(inside, last, -1)
                mine += np.bincount(bins[np.cumsum(inside[:-1]) > 0], minlength=BINS)
    for lang, mine in counts.items():
        seen = np.flatnonzero(mine)
        yield pd.DataFrame({"lang": lang, "bin": seen.astype(np.int32), "n": mine[seen]})


class LanguageModel:
    """Log-probability of each hashed n-gram under each language."""

    def __init__(self, languages: list[str], log_prob: np.ndarray):
        self.languages = languages
        self.log_prob = log_prob  # BINS x languages

    def proportions(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Language proportions of each (lower-case) text, before and after set selection."""
        bins, first, last, doc = _grams(texts)
        n_docs, n_langs = len(texts), len(self.languages)
        if not len(first):
            even = np.full((n_docs, n_langs), 1.0 / n_langs)
            return even, even
        like = sums_between(self.log_prob[bins], first, last)
        top = like.max(axis=1, keepdims=True)
        like = np.exp(np.maximum(like - top, -30.0))
        words = np.bincount(doc, minlength=n_docs)
        full = np.flatnonzero(words)
        edges = np.concatenate([[0], np.cumsum(words[full])[:-1]])
        row = np.repeat(np.arange(len(full)), words[full])
        n = words[full][:, None]

        def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(EM_ROUNDS):
                part = like * share[row]
                part /= part.sum(axis=1, keepdims=True)
                share = np.add.reduceat(part, edges, axis=0) / n
            gain = np.log((like * share[row]).sum(axis=1))
            return share, np.add.reduceat(gain, edges)

        mixed, _ = fit(np.full((len(full), n_langs), 1.0 / n_langs))
        rank = np.argsort(np.argsort(-mixed, axis=1, kind="stable"), axis=1, kind="stable")
        penalty = 0.5 * np.log(n[:, 0] + 1.0)
        best = np.where(rank == 0, 1.0, 0.0)
        best_value = np.add.reduceat(np.log((like * best[row]).sum(axis=1)), edges)
        for size in range(2, n_langs + 1):
            share = np.where(rank < size, mixed + 1e-9, 0.0)
            share, value = fit(share / share.sum(axis=1, keepdims=True))
            value = value - penalty * (size - 1)
            better = value > best_value
            if not better.any():
                break
            best[better], best_value = share[better], np.maximum(value, best_value)
        before, after = (np.full((n_docs, n_langs), 1.0 / n_langs) for _ in range(2))
        before[full], after[full] = mixed, best
        return before, after


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn n-gram probabilities from all whole documents that have a label and a text."""
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    known = known.where("lang is not null and text is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((BINS, 0), np.float32))
    counted = (known.mapInPandas(_count_grams, "lang string, bin int, n long")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BINS, len(languages)), 0.5)
    table[counted["bin"], [languages.index(x) for x in counted["lang"]]] += counted["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                       text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, main language, that language's share and the mixture.

    Returns ``doc_id, lang_pred, score, languages, shares`` and, unchanged, the columns named
    in ``carry`` (none by those names).  A text that is null or holds
    no letter is ``und`` with score 0 and no languages; so is every text if the model
    knows no language.  Repeated rows are each answered alike.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for batch in batches:
            raw = batch["text"].tolist()
            texts = encode_all(t.lower() if t else t for t in raw)
            main, score, mix, shares = [], [], [], []
            for a, b in chunked(map(len, texts)):
                if not len(names):
                    found = [None] * (b - a)
                else:
                    before, after = model.proportions(texts[a:b])
                    best = after.argmax(axis=1)
                    order = np.argsort(-after, axis=1, kind="stable")
                    found = [(names[k], float(p[k]), [names[j] for j in o if q[j] > 0], [float(q[j]) for j in o if q[j] > 0])
                             for k, p, q, o in zip(best, before, after, order)]
                for t, x in zip(raw[a:b], found):
                    x = x if x and t and any(map(str.isalpha, t)) else (UNDETERMINED, 0.0, [], [])
                    for out, value in zip((main, score, mix, shares), x):
                        out.append(value)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": main,
                                "score": np.clip(np.array(score, float), 0.0, 1.0),
                                "languages": mix, "shares": shares,
                                **{c: batch[f"carry_{i}"] for i, c in enumerate(carry)}})

    kind = docs.schema[doc_id].dataType.simpleString()
    more = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        *[F.col(f"`{c}`").alias(f"carry_{i}") for i, c in enumerate(carry)])
            .mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double, "
                                  f"languages array<string>, shares array<double>{more}"))
