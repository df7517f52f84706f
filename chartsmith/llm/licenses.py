"""Find licence texts and notices inside documents.

Templates are cut into word k-grams; the smallest hash of every few neighbours is kept as a
fingerprint and put into an inverted index.  A document's k-grams are looked up there, and
around each run of hits a banded alignment of template and document words gives the share
of the template that is matched and the span it takes up.  Whole licence texts are aligned
only where a document holds many of their fingerprints in line.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsmith.llm.text_arrays import chunked, encode_all, flat, runs_of, word_hashes

# Usual notices and key sentences of common licences.  Words in braces tell versions and
# variants apart and must stand in the document as they are.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "MIT": (
        "Released under the {MIT} License",
        "Licensed under the {MIT} License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "GPL-3.0": (
        "This work is licensed under the {GNU General Public License, version 3}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3} of the License"),
    "GPL-2.0": (
        "This work is licensed under the {GNU General Public License, version 2}",
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2} of the License"),
    "LGPL-3.0": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU Lesser General Public License} as published by the Free Software Foundation, either {version 3} of the License",),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "{GNU Lesser General Public License} as published by the Free Software Foundation; either {version 2.1} of the License",),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU Affero General Public License} as published by the Free Software Foundation, either {version 3} of the License",),
    "EPL-2.0": (
        "made available under the terms of the {Eclipse Public License 2.0}",
        "made available under the terms of the {Eclipse Public License v. 2.0}"),
    "EPL-1.0": (
        "made available under the terms of the {Eclipse Public License v1.0}",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",),
    "CC-BY-4.0": (
        "Licensed under {CC BY 4.0}",
        "This work is licensed under a Creative Commons {Attribution 4.0} International License"),
    "CC-BY-SA-4.0": (
        "Licensed under {CC BY-SA 4.0}",
        "This work is licensed under a Creative Commons {Attribution-ShareAlike 4.0} International License"),
    "CC-BY-NC-4.0": (
        "Licensed under {CC BY-NC 4.0}",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial 4.0} International License"),
    "All-rights-reserved": ("All rights reserved",),
}

GRAM_WORDS = 3
WINDOW = 3
BAND = 6
MIN_COVERAGE = 0.8
LONG_WORDS = 80  # templates from this length on count as whole texts
LEAST_HITS = 0.1  # fingerprints in line, as a share of a whole text's words, that call for an alignment

_WORD_BYTE = np.zeros(256, bool)
for _first, _last in (b"09", b"az", b"AZ"):
    _WORD_BYTE[_first:_last + 1] = True
_WORD_BYTE[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Words:
    """Words of several texts with their hashes, byte positions and texts."""

    def __init__(self, texts: list[bytes]):
        data, self.start = flat(texts)
        self.begin, self.end = runs_of(_WORD_BYTE[data])
        self.hash = word_hashes(_LOWER[data], self.begin, self.end)
        self.doc = np.searchsorted(self.start, self.begin, side="right") - 1
        n = max(len(self.hash) - GRAM_WORDS + 1, 0)
        self.gram = np.zeros(n, np.uint64)
        for i in range(GRAM_WORDS):
            self.gram = self.gram * np.uint64(0x9E3779B97F4A7C15) + self.hash[i:i + n]
        self.whole = self.doc[:n] == self.doc[GRAM_WORDS - 1:GRAM_WORDS - 1 + n]  # within one text


def _winnowed(grams: np.ndarray) -> set[int]:
    """Positions of the smallest hash (the last of equals) in every window of neighbours."""
    size = min(WINDOW, len(grams))
    return {i + size - 1 - int(np.argmin(grams[i:i + size][::-1])) for i in range(len(grams) - size + 1)}


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order, and the words [first, last] they lie between.

    Template word ``i`` is compared with document words within ``band`` of ``i + shift``.
    """
    best: dict[int, tuple[int, int, int]] = {}  # last matched word -> matches, -skipped, first word
    for i, word in enumerate(template):
        near = range(max(i + shift - band, 0), min(i + shift + band + 1, len(words)))
        new = {}
        for j in near:
            if words[j] == word:
                before = max(((m, -(j - k) + g, f) for k, (m, g, f) in best.items() if k < j), default=(0, 0, j))
                new[j] = before[0] + 1, before[1], before[2]
        for j, found in new.items():
            best[j] = max(best.get(j, found), found)
    if not best:
        return 0, 0, -1
    last = max(best, key=lambda j: best[j][:2])
    return best[last][0], best[last][2], last


def align_long(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """The same as ``align`` for long texts, in time that grows with the matches in the band."""
    places = defaultdict(list)
    for j, word in enumerate(words.tolist()):
        places[word].append(j)
    last: list[int] = []  # number of matches - 1 -> earliest word they can end at
    first: list[int] = []
    for i, word in enumerate(template.tolist()):
        at = places.get(word, ())
        for j in reversed(at[bisect_left(at, i + shift - band):bisect_left(at, i + shift + band + 1)]):
            k = bisect_left(last, j)
            begin = first[k - 1] if k else j
            last[k:k + 1], first[k:k + 1] = [j], [begin]
    return (len(last), first[-1], last[-1]) if last else (0, 0, -1)


def whole_texts() -> dict[str, tuple[str, ...]]:
    """Full texts of common licences by name."""
    folder = files("chartsmith.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): (f.read_text("utf-8"),) for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def _holds(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether the words of ``run`` stand side by side somewhere in ``words``."""
    starts = np.flatnonzero(words[:max(len(words) - len(run) + 1, 0)] == run[0])
    return any((words[i:i + len(run)] == run).all() for i in starts)


class TemplateIndex:
    """Inverted index from winnowed fingerprints to the templates and places they occur in."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        plain = [t for texts in templates.values() for t in texts]
        texts = [_Words([t.encode()]) for t in plain]
        self.words = [t.hash for t in texts]
        self.needed = [[_Words([run.encode()]).hash for run in re.findall(r"\{([^{}]*\w[^{}]*)\}", t)]
                       if len(w) < LONG_WORDS else [] for t, w in zip(plain, self.words)]
        self.places = defaultdict(list)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # sorted fingerprints and their places
        for number, text in enumerate(texts):
            chosen = np.array(sorted(_winnowed(text.gram)), np.int64)
            if len(text.hash) >= LONG_WORDS:
                grams, at = np.unique(text.gram[chosen], return_index=True)
                self.long[number] = grams, chosen[at]
                continue
            for at in chosen.tolist():
                self.places[int(text.gram[at])].append((number, at))
        self.keys = np.array(sorted(self.places), np.uint64)
        self.long_keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *[g for g, _ in self.long.values()]]))

    def _whole_texts(self, words: _Words, edges: np.ndarray, min_coverage: float) -> Iterator[tuple[int, tuple]]:
        """Document and match of every whole text."""
        if not self.long:
            return
        hits = np.flatnonzero(np.isin(words.gram, self.long_keys) & words.whole)
        least = LEAST_HITS * min(len(self.words[number]) for number in self.long)
        bounds = np.searchsorted(hits, edges)
        for doc in np.flatnonzero(np.diff(bounds) >= least).tolist():
            own_hits = hits[bounds[doc]:bounds[doc + 1]]
            for number, (grams, places) in self.long.items():
                template = self.words[number]
                if len(own_hits) < LEAST_HITS * len(template):
                    continue
                found = np.minimum(np.searchsorted(grams, words.gram[own_hits]), len(grams) - 1)
                same = grams[found] == words.gram[own_hits]
                at, place = own_hits[same], places[found[same]]
                band = max(BAND, len(template) // 10)
                while len(at) >= LEAST_HITS * len(template):
                    shift = np.sort(at - place)
                    inside = np.searchsorted(shift, shift + band, side="right") - np.arange(len(shift))
                    top = int(np.argmax(inside))
                    if inside[top] < LEAST_HITS * len(template):
                        break
                    line = (at - place >= shift[top]) & (at - place <= shift[top] + band)
                    low = max(int(at[line][0] - place[line][0]), int(edges[doc]))
                    high = min(int(at[line][-1] - place[line][-1]) + len(template), int(edges[doc + 1]))
                    matched, first, last = align_long(template, words.hash[low:high], int(shift[top]) - low, 2 * band)
                    if matched >= min_coverage * len(template):
                        span = int(words.begin[low + first]), int(words.end[low + last])
                        yield doc, (matched, matched / len(template), self.names[number], *span)
                    at, place = at[~line], place[~line]

    def scan(self, texts: list[bytes], min_coverage: float) -> list[tuple[int, str, float, int, int]]:
        """Text, licence, coverage and byte span of every match, best first where they overlap."""
        words = _Words(texts)
        edges = np.searchsorted(words.doc, np.arange(len(texts) + 1))
        tried: dict[tuple[int, int], list[int]] = defaultdict(list)
        found = defaultdict(list)
        for at in np.flatnonzero(np.isin(words.gram, self.keys) & words.whole):
            doc = int(words.doc[at])
            for number, place in self.places[int(words.gram[at])]:
                shift, template = int(at) - place, self.words[number]
                seen = tried[doc, number]
                if seen and shift - seen[-1] <= BAND // 2:
                    continue
                seen.append(shift)
                low = max(shift - BAND, int(edges[doc]))
                own = words.hash[low:min(shift + len(template) + BAND, int(edges[doc + 1]))]
                matched, first, last = align(template, own, shift - low)
                if matched >= min_coverage * len(template) and all(
                        _holds(own[first:last + 1], run) for run in self.needed[number]):
                    span = int(words.begin[low + first]), int(words.end[low + last])
                    found[doc].append((matched, matched / len(template), self.names[number], *span))
        for doc, match in self._whole_texts(words, edges, min_coverage):
            found[doc].append(match)
        out = []
        for doc, matches in found.items():
            kept: list[tuple] = []
            for match in sorted(matches, key=lambda m: (-m[1] * m[0], m[2:])):
                if all(match[4] <= k[3] or match[3] >= k[4] for k in kept):
                    kept.append(match)
            start = int(words.start[doc])
            out += [(doc, m[2], m[1], m[3] - start, m[4] - start) for m in sorted(kept, key=lambda m: m[3])]
        return out


def scan_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] | None = None,
                  doc_id: str = "doc_id", text: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, license, coverage, start, end`` for every licence text found.

    ``start`` and ``end`` count code points.  Of matches that overlap only the one with most
    matched words stays.  Texts that are null, empty or hold no licence give no row; repeated
    rows each give theirs.  Templates need ``GRAM_WORDS`` words at least.
    """
    if not templates:
        whole = whole_texts()
        templates = {name: TEMPLATES.get(name, ()) + whole.get(name, ()) for name in [*TEMPLATES, *(whole.keys() - TEMPLATES)]}
    if short := [t for texts in templates.values() for t in texts if len(re.findall(r"[^\W_]+", t)) < GRAM_WORDS]:
        raise ValueError(f"templates with fewer than {GRAM_WORDS} words: {short}")
    index = TemplateIndex(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, out = encode_all(batch["text"]), batch["doc_id"].to_numpy(), []
            for a, b in chunked(map(len, texts)):
                for doc, name, coverage, start, end in index.scan(texts[a:b], min_coverage):
                    whole = texts[a + doc]
                    first = len(whole[:start].decode("utf-8", "replace"))
                    out.append((ids[a + doc], name, coverage, first,
                                first + len(whole[start:end].decode("utf-8", "replace"))))
            yield pd.DataFrame(out, columns=["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(scan, f"doc_id {kind}, license string, coverage double, start long, end long"))
