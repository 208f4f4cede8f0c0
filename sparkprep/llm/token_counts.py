"""Token counts of whole texts, without merging the words that are known to be one token.

A byte-level tokenizer splits a text into words with the blank before them and merges the bytes of each.  Most words
of a text end up as one token.  Which strings do so depends on the vocabulary only, so it is proved once, before the
job: every vocabulary string is merged alone, and those that come out as one token are kept.  Tasks count
such words directly and merge only the rest.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.encoding import small_batches
from sparkprep.llm.tokenizer import Runs, byte_letters, tokenizer_spec

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A part ends before white space or at the end of the text, where a word always ends.
PARTS = regex.compile(r"(?s).{1,65536}\s*\S*")
# Later versions of Unicode have more letters than the tokenizer knows, but none in this range.
OTHER_SCRIPTS = re.compile(r"[^\u0000-ԯ‐-‧]")


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The length of every text: ``doc_id``, ``n_bytes`` (in UTF-8), ``n_tokens``.

    ``tokenizer`` is the file of a byte-level tokenizer, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    No tokens are added.  A special token's string inside a text counts as that token.

    One row per input row, repeated rows included.  A null text counts as empty and has no
    bytes and no tokens.  A task holds a few megabytes of text at a time, or one longer text.
    """
    spec = tokenizer_spec(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    single = single_tokens(spec)  # as many strings as the vocabulary has, at most
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec, single)
        for batch in small_batches(batches):
            counts = [counter.count(text) for text in batch.column("text").to_pylist()]
            sizes = pa.compute.cast(pa.compute.binary_length(batch.column("text")), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(measure, f"doc_id {id_type}, n_bytes long, n_tokens long")


def single_tokens(spec: str) -> frozenset[str]:
    """The vocabulary's strings that the tokenizer encodes as one token when they stand alone as a word."""
    library = _library(spec)
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    proved = set()
    for token in library.get_vocab(with_added_tokens=False):
        if all(letter in byte_of for letter in token) and len(library.model.tokenize(token)) == 1:
            try:
                proved.add(bytes(map(byte_of.__getitem__, token)).decode())
            except UnicodeDecodeError:  # part of a character, which is never a word
                pass
    return frozenset(proved)


def _library(spec: str):
    """The tokenizer, if its texts are split as ``WORDS`` does."""
    from tokenizers import Tokenizer

    parts = json.loads(spec)
    splitter = parts["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    stripping = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    if parts["normalizer"] or not plain or stripping or parts["model"]["type"] != "BPE":
        raise ValueError("tokens are counted for byte-level BPE without normalisation only")
    return Tokenizer.from_str(spec)


class TokenCounter:
    """Counts the tokens of texts; ``single`` holds the words that are one token."""

    def __init__(self, spec: str, single: frozenset[str], max_words: int = 200_000):
        self.library, self.single, self.letters = _library(spec), single, byte_letters()
        special = [re.escape(t["content"]) for t in json.loads(spec)["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or "(?!)")
        self.merged = Runs(self._merge, max_words)

    def count(self, text: str) -> int:
        between = self.special.split(text)
        return len(between) - 1 + sum(self._count_part(part) for piece in between for part in PARTS.findall(piece))

    def _count_part(self, part: str) -> int:
        if OTHER_SCRIPTS.search(part):
            words = [part[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(part)]
        else:
            words = WORDS.findall(part)
        rest = [word for word in words if word not in self.single]
        return len(words) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def _merge(self, word: str) -> int:
        return len(self.library.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))
