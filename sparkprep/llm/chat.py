"""Training examples from conversations, by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is trained on.  A turn is written as ``<|start|>role``, a new line, the text and ``<|end|>``.  Where a
text itself holds ``<|``, with any number of backslashes between the two characters, one more
backslash goes between them; reading removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sparkprep.llm.encoding import small_batches

BATCH_CHARS = 4_000_000
START, END = "<|start|>", "<|end|>"
TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Columns: ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_end`` (code points of the
    trainable reply in ``text``).  If turns follow the last reply, or there is no reply, one more row holds the
    whole conversation with a null loss, so that no turn is lost; leave it out for training.

    Turns are ordered by number, then role and text; rows without a number come first.  Null roles and
    texts count as empty, and a line break in a role becomes a space.  A task holds one conversation's text at a time.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "example", "text", "loss_start", "loss_end"]
    types = [to_arrow_type(turns.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    rows = turns.select(
        "conv_id", "turn",
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, so_far, example, whole, started = None, "", 0, True, False
        found, held = [], 0
        for batch in small_batches(batches):
            for conv, role, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if not started or conv != current:
                    if not whole:
                        found.append((current, example, so_far, None, None))
                    current, so_far, example, started = conv, "", 0, True
                opening, reply = f"{START}{escape(role)}\n", escape(said)
                begin = len(so_far) + len(opening)
                so_far += f"{opening}{reply}{END}"
                whole = role == "assistant"
                if whole:
                    found.append((conv, example, so_far, begin, begin + len(reply)))
                    example, held = example + 1, held + len(so_far)
                if held > BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                    found, held = [], 0
        if not whole:
            found.append((current, example, so_far, None, None))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(expand, f"conv_id {conv_type}, example long, text string, loss_start long, loss_end long")
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation, to compare with its source.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, new line, text, new line of each turn), ``loss_chars`` and
    ``loss_sha256`` (all trainable text in order), ``formatted_chars`` (of all examples).
    """
    conv_type = examples.schema["conv_id"].dataType.simpleString()
    reply = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            turns = [read_turns(text) for text in batch.column("text").to_pylist()]
            said = ["".join(f"{role}\n{text}\n" for role, text in found) for found in turns]
            trained = ["".join(map(unescape, replies)) for replies in batch.column("replies").to_pylist()]
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "n_turns": pa.array(map(len, turns), pa.int64()),
                "turns_sha256": pa.array(map(sha256, said), pa.string()),
                "loss_chars": pa.array(map(len, trained), pa.int64()),
                "loss_sha256": pa.array(map(sha256, trained), pa.string()),
                "formatted_chars": batch.column("formatted_chars"),
            })

    return read.withColumn("replies", F.col("replies.reply")).mapInArrow(
        digest,
        f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
