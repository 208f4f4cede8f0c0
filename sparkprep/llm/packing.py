"""Filling fixed-length training windows with documents, by the sum-of-squares rule.

A document's ids are followed by an end id.  What fills whole windows leaves at once;
the rest of at most one window is placed on arrival into the fill level that keeps the
sum of squared counts of partly filled windows smallest.  That rule avoids many windows
with the same gap, so later rests find a gap that they fill exactly.  When a task ends, its
emptiest windows are cut up to fill the gaps of the others, which leaves one window
with padding for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.encoding import small_batches
from sparkprep.llm.tokenizer import encoder, tokenizer_spec

WINDOW = 4_096
END_ID = 2
MOST_OPEN = 2_048
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    window: int = WINDOW,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut and place every document: one row per piece.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (the piece's place in its window).  Every id lies in
    exactly one piece and pieces leave no gap within a window.  A null text counts as empty: its only
    id is the end id.  Repeated rows are packed as often as they occur.
    """
    spec = tokenizer_spec(tokenizer)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec)
        windows = Windows(window, first_id=TaskContext.get().partitionId() << 32)
        id_arrow = None
        for batch in small_batches(batches):
            id_arrow = batch.schema.field("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                windows.add(doc, enc.encode(text) + end)
            yield as_batch(windows.take_full(), id_arrow)
        if id_arrow is not None:
            windows.fill_gaps()
            yield as_batch(windows.take_rest(), id_arrow)

    return rows.mapInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def as_batch(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*pieces) if pieces else [[]] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], list(names))


class Windows:
    """The windows that one task fills.

    ``counts[level]`` is the number of open windows that hold ``level`` ids.  At most
    ``MOST_OPEN`` windows are open at once; beyond that their gaps are filled early.
    """

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.full: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        """Place a document's ids; whole windows first, then the rest."""
        total = len(ids) // ID_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._close([self._piece(doc, ids, start, self.size, total)])
        if rest := total - whole:
            self._place([self._piece(doc, ids, whole, rest, total)], rest, self.best_level(rest))
        if self.counts.sum() > MOST_OPEN:
            self.fill_gaps()

    def best_level(self, length: int) -> int:
        """The fill level for ``length`` more ids that minimises the sum of squared counts.

        Level 0 stands for a new window; full windows do not count.  Ties go to the fullest.
        """
        last = self.size - length
        change = 2 * self.counts[length : self.size + 1] + 1
        change[last] = 0
        change[1:] -= 2 * self.counts[1 : last + 1] - 1
        change[1:][self.counts[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def fill_gaps(self) -> None:
        """Cut the emptiest windows up to fill the others; at most one stays open."""
        levels = sorted(self.open)
        rows = [(level, pieces) for level in levels for pieces in self.open[level]]
        self.open, self.counts[:] = {}, 0
        low, high = 0, len(rows) - 1
        while low < high:
            level, pieces = rows[high]
            source_level, source = rows[low]
            gap = self.size - level
            if source_level <= gap:
                pieces, level, low = pieces + source, level + source_level, low + 1
            else:
                moved, kept = cut(source, gap)
                pieces, level = pieces + moved, self.size
                rows[low] = (source_level - gap, kept)
            rows[high] = (level, pieces)
            if level == self.size:
                self._close(pieces)
                high -= 1
        if low == high:
            level, pieces = rows[low]
            self._place(pieces, level, 0)

    def take_full(self) -> list[tuple]:
        """Pieces of windows filled since the last call."""
        out, self.full = self.full, []
        return out

    def take_rest(self) -> list[tuple]:
        """All remaining pieces, those of partly filled windows included."""
        for windows in self.open.values():
            for pieces in windows:
                self._close(pieces)
        self.open, self.counts[:] = {}, 0
        return self.take_full()

    def _piece(self, doc, ids: bytes, start: int, length: int, total: int) -> tuple:
        return doc, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], total

    def _place(self, pieces: list[tuple], length: int, level: int) -> None:
        if level:
            pieces = self.open[level].pop() + pieces
            self.counts[level] -= 1
        if level + length == self.size:
            self._close(pieces)
        else:
            self.open.setdefault(level + length, []).append(pieces)
            self.counts[level + length] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.full.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1


def cut(pieces: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Split a window's pieces after ``length`` ids."""
    first, rest = [], []
    for doc, start, size, ids, total in pieces:
        take = min(size, length)
        length -= take
        if take:
            first.append((doc, start, take, ids[: take * ID_BYTES], total))
        if take < size:
            rest.append((doc, start + take, size - take, ids[take * ID_BYTES :], total))
    return first, rest
