"""Periodic runs of words inside documents, found by online dyadic square catching.

A run repeats the same few words again and again, as broken pages and degenerate generated text do.  The
search reads a text word by word.  For every power of two, the words read so far are cut into complete blocks of
that size.  A catcher watches each complete block until the text has moved on by twice its size: every further word
completes a suffix as long as the block, which is compared with it by hash.  An equal suffix at distance ``p`` is the start
of a square, the same ``p`` words twice.  Exactly one block of each size watches any word, so a text of
``n`` words needs ``n log n`` comparisons.  Those of one size are made together, as one array operation.

Squares with the same distance are merged into runs by an exact comparison of the words, so equal hashes of different
words never make a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.dart_minhash import STEP, U64, mix
from sparkprep.llm.encoding import small_batches

MIN_COPIES = 4
MIN_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_periodic_runs(
    docs: DataFrame,
    min_copies: int = MIN_COPIES,
    min_words: int = MIN_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The periodic runs of every document: ``doc_id``, ``n_words``, ``runs``, ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` holds ``start``, ``length`` and ``period``
    in words, by start and then period.  A run has at least ``min_copies`` copies of its period (four or more)
    and ``min_words`` words, has no smaller period, and cannot be extended on either side.  Runs may overlap.
    ``collapsed`` is the text with the first copy of each run only, its words joined by single spaces.

    One row per input row, repeated rows included.  Null and empty texts have no words, no runs and an
    empty ``collapsed``.  A task holds a few megabytes of text at a time, or one longer text.
    """
    if min_copies < 4:
        raise ValueError("runs of fewer than four copies are not caught")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, runs, collapsed = [], [], []
            for text in batch.column("text").to_pylist():
                words = text.encode().split()
                found = periodic_runs(numbered(words), min_copies, min_words)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(first_copies(words, found)).decode())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    run_type = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(search, f"doc_id {id_type}, n_words long, runs {run_type}, collapsed string")


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def first_copies(words: list[bytes], runs: list[tuple[int, int, int]]) -> Iterator[bytes]:
    """The words that no run repeats."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return compress(words, kept.tolist())


def periodic_runs(words: np.ndarray, min_copies: int = MIN_COPIES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of all runs, by start and then period."""
    n, size, found = len(words), 1, {}
    known_end = np.zeros(n, np.int64)  # for each word, where the runs found so far that hold it end
    hashes = mix(words.astype(U64) + STEP)  # of the ``size`` words from each place on
    while min_copies * size <= n:
        # Words read so far, the end of the block that watches the last of them, and the distance between the two.
        read = np.arange(2 * size, n + 1)
        block = (read // size - 1) * size
        caught = hashes[read - size] == hashes[block - size]
        # Four copies cover two neighbouring blocks of at most their period, which catch the same distance.
        squares = np.flatnonzero(caught[:-size] & caught[size:])
        if len(squares):
            start, end = block[squares] - size, read[squares] + size
            new = known_end[start] < end
            for period in np.unique((read - block)[squares[new]]).tolist():
                for first, last in equal_stretches(words, period):
                    if last - first >= max(min_words, min_copies * period):
                        found.setdefault((first, last), period)  # multiples of a period come after it
                        np.maximum(known_end[first:last], last, out=known_end[first:last])
        hashes = mix(hashes[:-size] * STEP + hashes[size:])
        size *= 2
    return sorted(((first, last - first, period) for (first, last), period in found.items()), key=lambda run: (run[0], run[2]))


def equal_stretches(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of every longest stretch with the period that holds it at least twice."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= period
    return zip(starts[long].tolist(), (ends[long] + period).tolist())
