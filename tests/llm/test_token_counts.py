"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from sparkprep.llm import token_counts

PARTS = [
    "a", "the", " the", "ing", "'s", "'LL", " ", "  ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", " ", "　", "é", "ß", "中文", "1",
    "²", "!", "…", "🙂", "՘", "₏", "्", "<|endoftext|>", "<|endoftext", "|>", "Ġ", "x" * 90,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(n):
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 16))) for _ in range(n)]


def test_counts_against_the_library(spark, path):
    texts = [*random_texts(3000), None, "long text " * 20_000, "\n" * 70_000 + "a" + " " * 70_000 + "b", "中" * 70_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(path)
    expected = {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    }
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()} == expected
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0


def test_proved_words_are_one_token(path):
    library = Tokenizer.from_file(path)
    single = token_counts.single_tokens(token_counts.tokenizer_spec(path))
    assert len(single) > 40_000
    words = [w for w in sorted(single) if token_counts.WORDS.fullmatch(w)]
    assert all(len(e.ids) == 1 for e in library.encode_batch(words, add_special_tokens=False))


def test_characters_that_split_alike(path):
    """Every character that the fast split accepts is split as the tokenizer does."""
    splitter = Tokenizer.from_file(path).pre_tokenizer
    for char in map(chr, range(0x2100)):
        text = f"a{char}1{char}.{char} {char}"
        if not token_counts.OTHER_SCRIPTS.search(text):
            assert [m.span() for m in token_counts.WORDS.finditer(text)] == [at for _, at in splitter.pre_tokenize_str(text)]


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        token_counts.single_tokens(token_counts.tokenizer_spec())
