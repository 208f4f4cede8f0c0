"""Encoding and decoding of whole texts by tree concatenation.

A long text is cut into leaves at fixed distances, without looking for a good
place.  The leaves are encoded on their own, very long texts' pieces in different
tasks.  Neighbours are then joined pair by pair: a window around the join is encoded
again and grows until it agrees with the ids on both sides.  Byte-pair encoding has one
result in which every two neighbouring tokens fit each other, so ids that agree at
both ends of the window continue correctly beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.tokenizer import ID_TYPE, TextEncoder, encoder, tokenizer_spec

LEAF_CHARS = 8_192
PIECE_CHARS = 65_536


def encode_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = LEAF_CHARS,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers).

    One row per input row, repeated rows included.  A null text counts as empty and has
    no ids; a null id stays null.  Texts over ``piece_chars`` are cut into pieces that
    other tasks encode; each task needs memory for one whole text at most.
    """
    spec = tokenizer_spec(tokenizer)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec)
        for batch in small_batches(batches):
            ids = [encode_tree(enc, t, leaf_chars) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for number, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                at = range(0, len(text), piece_chars)
                yield pa.record_batch({
                    "doc_id": pa.array([number] * len(at), batch.schema.field("doc_id").type),
                    "row": pa.array([row] * len(at), pa.int64()),
                    "piece": pa.array(range(len(at)), pa.int32()),
                    "text": pa.array([text[i : i + piece_chars] for i in at], pa.string()),
                })

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec)
        for batch in small_batches(batches):
            ids = [encode_tree(enc, t, leaf_chars) for t in batch.column("text").to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        texts = group["text"].tolist()
        leaves = [np.frombuffer(x, ID_TYPE) for x in group["ids"]]
        ids = join_leaves(encoder(spec), "".join(texts), [len(t) for t in texts], leaves)
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1], "ids": [ids.tobytes()]})

    size = F.length("text")
    short = rows.where(size <= piece_chars).mapInArrow(whole, f"doc_id {id_type}, ids binary")
    long = (
        rows.where(size > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, f"doc_id {id_type}, row long, piece int, text string")
        .repartition("row", "piece")
        .mapInArrow(pieces, f"doc_id {id_type}, row long, piece int, text string, ids binary")
        .groupBy("row")
        .applyInPandas(join, f"doc_id {id_type}, ids binary")
    )
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that the tokenizer gives for ``ids``."""
    spec = tokenizer_spec(tokenizer)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec)
        for batch in small_batches(batches, "ids"):
            texts = [enc.decode(x) for x in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, decoded string")


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` in ``column``, one row at least."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # Python workers outlive their tasks


def encode_tree(enc: TextEncoder, text: str, leaf_chars: int = LEAF_CHARS) -> bytes:
    """Ids of ``text``, from leaves of ``leaf_chars`` characters joined pair by pair."""
    if len(text) <= leaf_chars:
        return enc.encode(text)
    texts = [text[i : i + leaf_chars] for i in range(0, len(text), leaf_chars)]
    leaves = [np.frombuffer(enc.encode(t), ID_TYPE) for t in texts]
    return join_leaves(enc, text, [len(t) for t in texts], leaves).tobytes()


def join_leaves(enc: TextEncoder, text: str, sizes: list[int], leaves: list[np.ndarray]) -> np.ndarray:
    """Join the ids of neighbouring parts of ``text`` level by level until one array is left."""
    ends = np.cumsum(sizes).tolist()
    nodes = list(zip([0, *ends[:-1]], ends, leaves))
    while len(nodes) > 1:
        pairs = [
            (a[0], b[1], join_pair(enc, text, a[0], a[1], b[1], a[2], b[2]))
            for a, b in zip(nodes[::2], nodes[1::2])
        ]
        nodes = pairs + nodes[len(pairs) * 2 :]
    return nodes[0][2]


def join_pair(
    enc: TextEncoder, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Ids of ``text[start:end]`` from those of its two parts, which meet at ``middle``."""
    reach = 32
    while True:
        low, high = max(start, middle - reach), min(end, middle + reach)
        across = tokens_at(enc, text[low:high], low)
        keep_left, keep_right = 0, len(right)
        first, last = 0, len(across)
        if low > start:
            before = tokens_at(enc, text[low:middle], low)
            known = same_length((t[0] for t in reversed(before)), reversed(left[-len(before) :].tolist()))
            agreed = same_length(before, across)
            first = len(before) - known
            keep_left = len(left) - known
        if high < end:
            after = tokens_at(enc, text[middle:high], middle)
            known_right = same_length((t[0] for t in after), right[: len(after)].tolist())
            agreed_right = same_length(reversed(after), reversed(across))
            last = len(across) - len(after) + known_right
            keep_right = known_right
        left_fits = low == start or first < agreed
        right_fits = high == end or len(after) - known_right < agreed_right
        if left_fits and right_fits and first < last:
            window = np.array([t[0] for t in across[first:last]], ID_TYPE)
            return np.concatenate([left[:keep_left], window, right[keep_right:]])
        if low == start and high == end:
            return np.array([t[0] for t in across], ID_TYPE)
        reach *= 2


def tokens_at(enc: TextEncoder, text: str, offset: int) -> list[tuple[int, int, int]]:
    """Each token's id, start and end, counted from the start of the whole text."""
    found = enc.library.encode(text, add_special_tokens=False)
    return [(i, a + offset, b + offset) for i, (a, b) in zip(found.ids, found.offsets)]


def same_length(one, other) -> int:
    """How many items two sequences have in common at their start."""
    n = 0
    for a, b in zip(one, other):
        if a != b:
            break
        n += 1
    return n
