"""Send numpy arrays between tasks: many small values in few rows.

Values are dealt out by a part number into one row per part, each column a binary with the
values of that part.  A shuffle on the part number then brings together what belongs
together at a fraction of the cost of one row per value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_PER_PART = 2000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary for each range between consecutive bounds of ``values`` (first axis)."""
    values = np.ascontiguousarray(values)
    width = values.dtype.itemsize * int(np.prod(values.shape[1:], dtype=np.int64))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(values)])


def restored(column: pa.Array | pa.ChunkedArray, kind: str, width: int = 1) -> np.ndarray:
    """The values of all binaries of a column in a row; ``width`` over 1 gives a matrix."""
    data = np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)
    return data.reshape(-1, width) if width > 1 else data


class Outbox:
    """Gathers values for all parts and hands them out as record batches."""

    def __init__(self, parts: int, names: list[str]):
        self.parts, self.names = parts, names
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.waiting.append((part, *columns))
        self.size += len(part)
        if self.size >= ROWS_PER_PART * self.parts:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            part, *columns = (np.concatenate(c) for c in zip(*self.waiting))
            self.waiting, self.size = [], 0
            order = np.argsort(part, kind="stable")
            present, first = np.unique(part[order], return_index=True)
            bounds = np.append(first, len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present.astype(np.int32)), *(binaries(c[order], bounds) for c in columns)],
                names=["part", *self.names])


def together(rows: DataFrame, parts: int) -> DataFrame:
    """Rows of part ``i`` in partition ``i``."""
    return rows.repartitionById(parts, rows["part"])


def home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part at which everything about a document meets."""
    return ((ids.astype(np.int64).view(np.uint64) * GOLDEN >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def by_document(rows: DataFrame, parts: int, widths: dict[str, int]) -> DataFrame:
    """One row per document from rows sent to their ``home``: ``doc_id`` and its values.

    ``rows`` hold ``part``, ``ids`` and, for each name in ``widths``, values of so many bytes.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            ids = restored(table["ids"], "<i8")
            order = np.argsort(ids, kind="stable")
            present, first = np.unique(ids[order], return_index=True)
            bounds = np.append(first, len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), *(binaries(restored(table[n], "u1").reshape(-1, w)[order], bounds) for n, w in widths.items())],
                names=["doc_id", *widths])

    return together(rows, parts).mapInArrow(gather, "doc_id long" + "".join(f", {n} binary" for n in widths))
