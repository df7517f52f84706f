"""Document fingerprints from prefix polynomial hashes.

With the modular hashes of all prefixes of a text, the hash of any span takes one
subtraction and one product, so spans compare without being read, and the longest common
extension of two places is found by binary search.  A fingerprint is the hash of the whole
text and the smallest scrambled hashes of its spans of fixed length, which estimate how
much two texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (911_382_323, 972_663_749)
SPAN = 12
SKETCH = 64


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo the prime 2**31 - 1."""
    values = (values & PRIME) + (values >> np.uint64(31))
    values = (values & PRIME) + (values >> np.uint64(31))
    return values - PRIME * (values >= PRIME)


class _Powers:
    """Powers of a base and of its inverse, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.steps = base, pow(base, -1, int(PRIME))
        self.tables = [np.ones(1, np.uint64)] * 2

    def up_to(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) < n:
            size = len(self.tables[0])
            self.tables = [np.concatenate([t, _reduced(t * np.uint64(pow(s, size, int(PRIME))))])
                           for s, t in zip(self.steps, self.tables)]
        return [t[:n] for t in self.tables]


_POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Prefix hashes of a text's code points under one or both bases."""

    def __init__(self, text: str, bases: int = 2, pad: int = 0):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.codes = np.concatenate([np.zeros(pad, np.uint64), codes]) if pad else codes
        self.size = len(self.codes)
        self.sums, self.inverse = [], []
        for powers in _POWERS[:bases]:
            forward, backward = powers.up_to(self.size + 1)
            total = np.zeros(self.size + 1, np.uint64)
            np.cumsum(_reduced(self.codes * forward[:-1]), out=total[1:])
            self.sums.append(_reduced(total))
            self.inverse.append(backward)

    def spans(self, start: np.ndarray | int, length: np.ndarray | int, base: int = 0) -> np.ndarray:
        """Hash of the span of ``length`` code points from each ``start``."""
        total = self.sums[base]
        return _reduced((total[start + length] + PRIME - total[start]) * self.inverse[base][start])

    def all_spans(self, length: int, base: int = 0) -> np.ndarray:
        total, n = self.sums[base], max(self.size - length + 1, 0)
        return _reduced(_reduced(total[length:length + n] + PRIME - total[:n]) * self.inverse[base][:n])

    def same(self, start: int, other: PrefixHashes, at: int, length: int) -> bool:
        """Whether both spans are equal, but for a chance of about length / 2**62."""
        return all(self.spans(start, length, b) == other.spans(at, length, b) for b in range(len(self.sums)))

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Length of the longest span that begins at both places."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, at, middle) else (low, middle - 1)
        return low

    def whole(self) -> int:
        return int(self.sums[0][-1]) << 31 | int(self.sums[1][-1])


def _smallest(spans: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` smallest distinct scrambled hashes (all, if there are fewer)."""
    mixed = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    if len(mixed) > 8 * SKETCH:
        few = np.unique(mixed[mixed < np.uint64((4 * SKETCH << 32) // len(mixed))])
        if len(few) >= SKETCH:
            return few[:SKETCH].astype("<u4")
    return np.unique(mixed)[:SKETCH].astype("<u4")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of spans that two texts have in common, from their sketches."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    union = np.union1d(one, other)[:max(min(SKETCH, len(one) + len(other)), 1)]
    return float(np.isin(union, one[np.isin(one, other)]).mean())


def _written(size: int, whole: int, sketch: np.ndarray) -> str:
    return f"{size:x}.{whole:016x}." + base64.b64encode(sketch.tobytes()).decode()


class _Printed:
    """A text with its fingerprint and the span hashes to build an edited text's from."""

    def __init__(self, text: str):
        self.text = text
        # The padding lets every code point end a span, so short texts have spans too.
        self.hashes = PrefixHashes(text, pad=SPAN - 1)
        self.spans = self.hashes.all_spans(SPAN)[:len(text)]
        self.sketch = _smallest(self.spans)
        self.fingerprint = _written(len(text), self.hashes.whole(), self.sketch)

    def edited(self, head: str) -> tuple[str, np.ndarray, str]:
        """The text with its last third replaced by ``head``, with sketch and fingerprint."""
        keep = len(self.text) - len(self.text) // 3
        edited = self.text[:keep] + head
        around = PrefixHashes(edited[max(keep - SPAN + 1, 0):], 1, pad=max(SPAN - 1 - keep, 0))
        sketch = _smallest(np.concatenate([self.spans[:keep], around.all_spans(SPAN)[:len(head)]]))
        return edited, sketch, _written(len(edited), PrefixHashes(edited, pad=SPAN - 1).whole(), sketch)


def fingerprint_neighbours(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness.

    Documents are taken by descending id; after the last comes the first.  The edited text
    has its last third replaced by as many code points of the next document.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  A null text is empty; null ids come last; rows that repeat an id follow
    each other by text.  Ids must be numbers.
    """
    session = docs.sparkSession
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(doc_id, [i / parts for i in range(1, parts + 1)], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []))
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Part i holds the ids above cut i - 1 up to cut i; the document at a cut is also the
    # one that follows the last of the next part, and the very first follows the very last.
    ends = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{kind}>")
    part = F.size(F.filter(ends, lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(part)
    lead = F.array(F.struct(part.alias("part"), F.lit(False).alias("lead")))
    if cuts:
        lead = F.when(F.array_contains(ends, F.col("doc_id")), F.concat(lead, F.array(F.struct(
            F.pmod(part + 1, F.lit(len(cuts))).alias("part"), F.lit(True).alias("lead"))))).otherwise(lead)
    placed = (rows.withColumn("_to", F.explode(lead)).select("doc_id", "text", "_to.part", "_to.lead")
              .repartitionByRange(parts, "part")
              .sortWithinPartitions("part", "lead", F.col("doc_id").desc_nulls_last(), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    yield from zip(*[c.to_pylist() for c in batch.slice(at, 256).columns])

        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        schema = pa.schema(list(zip(names, [id_type, pa.int64(), pa.string(), pa.string(), pa.string(),
                                            pa.float64(), pa.float64()])))
        out, before, first = [], None, None

        def compared(one: tuple, other: _Printed) -> dict:
            mine = one[1]
            text, sketch, fingerprint = mine.edited(other.text[:len(mine.text) // 3])
            return dict(zip(names, (one[0], len(mine.text), hashlib.sha256(text.encode()).hexdigest(),
                                    mine.fingerprint, fingerprint, likeness(mine.sketch, sketch),
                                    likeness(mine.sketch, other.sketch))))

        for key, content, part, lead in rows_of():
            if before and part != before[2]:  # a part without a lead row: the only one there is
                out.append(compared(before, first[1]))
                before = None
            if lead and not before:
                continue
            now = key, _Printed(content), part
            if before:
                out.append(compared(before, now[1]))
            else:
                first = now
            before = None if lead else now
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if before:
            out.append(compared(before, first[1]))
        yield pa.RecordBatch.from_pylist(out, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema[doc_id].dataType)
    return placed.mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
