"""Compressed files of a corpus's token ids, in order of document id.

Ids are written with one canonical Huffman code of limited length, made from their counts in the
whole corpus.  A file holds independent blocks of whole documents.  Each block stores the bit offset of
every 256th id, so a reader decodes all stretches at once with one table.

Layout under the folder: ``code`` (``id``, ``bits``: the canonical code follows from the
lengths) and ``blocks`` (``part``, ``start``: ids before the block in its part, ``doc_ids``,
``doc_tokens``, ``n_ids``, ``bits``, ``checkpoints``), both Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.encoding import small_batches
from sparkprep.llm.huffman import Code, code_lengths
from sparkprep.llm.tokenizer import ID_TYPE, encoder, tokenizer_spec
from sparkprep.session import run_folder

END_ID = 2
BLOCK_IDS = 262_144
ENCODED_BYTES = 8_000_000  # text encoded together: the more, the fewer words are looked up again


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    *,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write every document's ids, each followed by ``end_id``, under the new folder ``path``.

    Null ids come first; rows with the same id are ordered by a hash of their text.  A null text
    counts as empty: only its end id is written.  A document is never split between
    blocks, so a block has ``block_ids`` ids or one long document.
    """
    spark = docs.sparkSession
    blocks = _id_blocks(docs, tokenizer_spec(tokenizer), end_id, block_ids, id_col, text_col)
    plain = f"{run_folder(spark, 'token-ids')}/blocks"
    blocks.write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.parquet(plain)

    counts = blocks.select("width", "ids").mapInArrow(_count, "id long, n long")
    counted = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()  # at most one row per vocabulary entry
    ids, n = (counted[c].to_numpy().astype(np.int64) for c in ("id", "n"))
    lengths = code_lengths(n)
    code_rows = pa.table({"id": ids, "bits": lengths})
    spark.createDataFrame(code_rows.to_pandas(), "id long, bits long").coalesce(1).write.parquet(f"{path}/code")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in small_batches(batches, "ids"):
            streams = [
                code.encode(np.frombuffer(x, f"<u{w}"))
                for w, x in zip(batch.column("width").to_pylist(), batch.column("ids").to_pylist())
            ]
            kept = batch.select(["part", "start", "doc_ids", "doc_tokens", "n_ids"])
            for name, column in zip(("bits", "checkpoints"), zip(*streams)):
                kept = kept.append_column(name, pa.array(column, pa.binary()))
            yield kept

    doc_ids = blocks.schema["doc_ids"].dataType.simpleString()
    blocks.mapInArrow(
        compress,
        f"part int, start long, doc_ids {doc_ids}, doc_tokens array<long>, n_ids long, bits binary, checkpoints binary",
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    code_rows = spark.read.parquet(f"{path}/code").toArrow()  # at most one row per vocabulary entry
    ids, lengths = (code_rows[c].to_numpy() for c in ("id", "bits"))
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in small_batches(batches, "bits", 1_000_000):
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                stream, checkpoints, n_ids = (block[c].as_py() for c in ("bits", "checkpoints", "n_ids"))
                found = code.decode(stream, checkpoints, n_ids).tobytes()
                tokens = block["doc_tokens"].values.to_numpy()
                ends = np.cumsum(tokens)
                own = [found[(e - n) * 4 : e * 4] for n, e in zip(tokens.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "doc_id": block["doc_ids"].values,
                    "start": pa.array(ends - tokens + block["start"].as_py()),
                    "ids": pa.array(own, pa.binary()),
                })

    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per part
    starts = parts.select("part", before.alias("part_start"))
    placed = blocks.join(starts, "part").withColumn("start", F.col("start") + F.col("part_start"))
    return placed.drop("part", "part_start").mapInArrow(decode, f"doc_id {id_type}, start long, ids binary")


def _id_blocks(
    docs: DataFrame, spec: str, end_id: int, block_ids: int, id_col: str, text_col: str
) -> DataFrame:
    """Blocks of plain ids in order of document id: parts ascend, and so do blocks within a part."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(spec)
        width = 2 if enc.n_ids <= 1 << 16 else 4
        part, start, held, n_held = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), ID_TYPE).astype(f"<u{width}")
            return pa.record_batch({
                "part": pa.array([part], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([[d for d, _ in held]], pa.list_(doc_type)),
                "doc_tokens": pa.array([[len(x) // 4 for _, x in held]], pa.list_(pa.int64())),
                "n_ids": pa.array([n_held], pa.int64()),
                "width": pa.array([width], pa.int32()),
                "ids": pa.array([ids.tobytes()], pa.binary()),
            })

        for batch in small_batches(batches, most_bytes=ENCODED_BYTES):
            doc_type = batch.schema.field("doc_id").type
            for doc, found in zip(batch.column("doc_id").to_pylist(), enc.encode_all(batch.column("text"))):
                ids = found.as_py() + end
                if held and n_held + len(ids) // 4 > block_ids:
                    yield block()
                    start, held, n_held = start + n_held, [], 0
                held.append((doc, ids))
                n_held += len(ids) // 4
        if held:
            yield block()

    return ordered.drop("tie").mapInArrow(
        encode,
        f"part int, start long, doc_ids array<{id_type}>, doc_tokens array<long>, n_ids long, width int, ids binary",
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's count of every id."""
    total = np.zeros(0, np.int64)
    for batch in small_batches(batches, "ids"):
        for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids").to_pylist()):
            found = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(total))
            found[: len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.record_batch({"id": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})
