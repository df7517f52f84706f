"""Texts as flat byte arrays, so that numpy can work on many documents at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
SPACE = 32


def encode_all(texts: Iterable[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty, lone surrogates become ``?``."""
    return [t.encode("utf-8", "replace") if t else b"" for t in texts]


def chunked(sizes: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to ``limit`` at most.

    A single item larger than the limit gets a range of its own: nothing is cut.
    """
    start, total, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if i >= start:
        yield start, i + 1


def flat(parts: list[bytes], gap: int = 1, fill: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """All parts in one array, ``gap`` fill bytes before each and eight more after the last.

    Returns the bytes and the position of each part's first byte.
    """
    sep = fill * gap
    data = sep + sep.join(parts) + fill * (gap + 7)
    sizes = np.fromiter((len(p) + gap for p in parts), np.int64, len(parts))
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) + gap if len(parts) else np.zeros(0, np.int64)
    return np.frombuffer(data, np.uint8), starts.astype(np.int64)


def packed(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` (4 or 8) bytes that start at each position, as one integer each."""
    kind = np.dtype(f"<u{width}")
    n = len(data) - width + 1
    out = np.empty(max(n, 0), kind)
    for shift in range(min(width, max(n, 0))):
        out[shift::width] = np.frombuffer(data, kind, (n - shift + width - 1) // width, shift)
    return out


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (along the first axis) over each range [start, end)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[ends] - total[starts]


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, distinct: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each word [begin, end), the same wherever it stands.

    Without ``distinct`` some short words, such as ``a1`` and ``c0``, share a hash: enough for bins.
    """
    origin = np.zeros(len(data), np.int64)
    origin[begin] = begin
    place = np.arange(len(data)) - np.maximum.accumulate(origin)
    # Factors in proportion to the place would let two bytes that trade places give the same sum.
    factor = np.arange(1, place.max(initial=0) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (scrambled(factor) if distinct else factor)[place]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed, out=total[1:])
    return scrambled(total[end] - total[begin])


def scrambled(values: np.ndarray) -> np.ndarray:
    """A fixed mixing of 64-bit integers in which every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
