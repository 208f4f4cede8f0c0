"""Token ids of texts on the executors, from a ``tokenizers`` vocabulary file.

The library spends most of its time on normalising and splitting.  A tokenizer
that drops white space gives each run of other characters the same ids wherever it
stands, so ``TextEncoder`` encodes each run once and looks it up afterwards.
A word within a run has the ids of a run of its own, so one lookup serves both.
``encode_all`` takes a column of texts apart with Arrow, so that Python sees each run and word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

ID_TYPE = np.dtype("<u4")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-zß-öø-ÿ"
PLAIN_RUN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PLAIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^0-9{LETTERS}]+")


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizer file; without a path, ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    The driver reads the file and tasks carry its text, so executors need no copy of it.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


@lru_cache(maxsize=2)
def encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(spec)


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes and decodes as the file's tokenizer does, without its truncation and padding.

    ``max_runs`` bounds the memory of looked-up runs and words: two generations of that many
    are kept, and what the older one no longer serves is dropped.  Every Python worker of
    an executor holds its own, about 100 MB when full.
    """

    def __init__(self, spec: str, max_runs: int = 250_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(spec)
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.has_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)").search
        self.joins_with_spaces = parts["decoder"] is None
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_run = (
            [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": SPLIT}
            and not any(re.search(r"\s", s) or PLAIN_WORD.fullmatch(s.lower()) for s in self.special)
        )
        self.letters = byte_letters()
        self.model = self.library.model
        self.runs = Runs(self._encode_run, max_runs)
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.n_ids = size
        self.tokens = [self.library.id_to_token(i) or "" for i in range(size)]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_run:
            return self._encode_any(text)
        return b"".join(map(self.runs.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """``encode`` for every text of a column without nulls: each different run and word is looked up once."""
        if not self.by_run:
            return pa.array(map(self._encode_any, texts.to_pylist()), pa.large_binary())
        return joined_parts(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "), self._encode_runs)

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer's ``decode`` gives for the ids, special tokens included."""
        numbers = np.frombuffer(ids, ID_TYPE).tolist()
        if self.joins_with_spaces:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.library.decode(numbers, skip_special_tokens=False)

    def _encode_any(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _encode_run(self, run: str) -> bytes:
        """A plain run goes to the vocabulary's merges word by word; all else through the whole library."""
        if not run:
            return b""
        if not PLAIN_RUN.fullmatch(run) or self.has_special(run):
            return self._encode_any(run)
        words = PLAIN_WORD.findall(run.lower())
        return self._encode_word(run) if words == [run] else b"".join(map(self.runs.__getitem__, words))

    def _encode_runs(self, runs: pa.Array) -> pa.LargeBinaryArray:
        """Plain runs are cut into words together; all others are encoded one by one."""
        other = pc.invert(pc.match_substring_regex(runs, f"^(?:{PLAIN_RUN.pattern})?$"))
        for special in self.special:
            other = pc.or_(other, pc.match_substring(runs, special))
        lower = pc.utf8_lower(pc.if_else(other, "", runs))
        words = pc.split_pattern(pc.replace_substring_regex(lower, f"({PLAIN_WORD.pattern})", r"\1 "), " ")
        return pc.replace_with_mask(joined_parts(words, self._look_up), other, self._look_up(runs.filter(other)))

    def _look_up(self, runs: pa.Array) -> pa.LargeBinaryArray:
        return pa.array([self.runs[run] for run in runs.to_pylist()], pa.large_binary())

    def _encode_word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids)


def joined_parts(parts: pa.ListArray, encode: Callable[[pa.Array], pa.LargeBinaryArray]) -> pa.LargeBinaryArray:
    """The ids of each list's parts, joined; ``encode`` gets every different part once."""
    found = parts.flatten().dictionary_encode()
    ids = encode(found.dictionary).take(found.indices)
    ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset + parts.offsets.to_numpy() - parts.offsets[0].as_py()]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(ends), ids.buffers()[2]])


class Runs(dict):
    """A lookup that fills itself and holds at most two generations of ``size`` entries."""

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value
