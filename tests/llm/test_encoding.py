"""Token ids: whole texts against the tokenizers library, packing and files by exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sparkprep.llm import encoding, packing, token_files
from sparkprep.llm.huffman import Code, code_lengths
from sparkprep.llm.tokenizer import Runs, TextEncoder, encoder, tokenizer_spec
from sparkprep.session import run_folder

# Made up for the test: odd characters, control strings, and texts without white space.
ODD = ["", " \n\t", "Of the. " * 40, "in" * 300, "É́é̂ß中文<|endoftext|>it's\x1c\xa0İ", "a\x85b", "x" * 900, "'re''re <| </w> 12³"]


def library_ids(text):
    return np.array(encoder(tokenizer_spec()).library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def documents(spark):
    rows = [(i, t, 1, "clash") for i, t in enumerate([*ODD, None, "in" * 300])]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")


def test_tree_concatenation_equals_the_library():
    enc, pick = encoder(tokenizer_spec()), random.Random(1)
    parts = ["a", "in", "the", "'s", " ", "\n", "É", "́", "中", "!", "<|endoftext|>", "<|", "7", "Of"]
    for _ in range(1500):
        text = "".join(pick.choices(pick.sample(parts, pick.randint(1, 6)), k=pick.randint(0, 150)))
        assert encoding.encode_tree(enc, text, pick.choice([3, 11, 40])) == library_ids(text), text


def test_an_encoder_remembers_no_more_texts_than_it_may():
    enc = TextEncoder(tokenizer_spec(), max_runs=50)
    for i in range(400):
        letters = "".join(chr(97 + int(d)) for d in str(i))
        text = f"{letters} ({letters}), {letters.upper()}!"
        assert enc.encode(text) == library_ids(text)
    held = [lookup for lookup in vars(enc).values() if isinstance(lookup, Runs)]
    assert sum(len(lookup) + len(lookup.older) for lookup in held) <= 2 * 50


def test_a_column_of_texts_is_encoded_with_one_lookup_a_word():
    asked = []

    class Asked(Runs):
        def __getitem__(self, key):
            asked.append(key)
            return super().__getitem__(key)

    enc, pick = TextEncoder(tokenizer_spec()), random.Random(4)
    enc.runs = Asked(enc._encode_run, 50)
    # Made up for the test: words that differ in case and punctuation, and control strings.
    parts = ["Of", "THE", "in", "'S", "'ll", " ", " ", "\n", "\t", "É", "́", "中", "ß", "!", ".", "<|endoftext|>", "<|", "7"]
    texts = ["", *ODD, *("".join(pick.choices(parts, k=pick.randint(1, 90))) for _ in range(400))]
    column = pa.array(texts)
    for some in (column, column[5:40], column[:0]):
        assert enc.encode_all(some).to_pylist() == [library_ids(t) for t in some.to_pylist()]
    assert len(enc.runs) + len(enc.runs.older) <= 2 * 50
    asked.clear()
    enc.encode_all(pa.array(["Of the, of THE. 中\n7"] * 30))
    assert sorted(asked) == ["", ",", ".", "7", "of", "the", "中"]


@pytest.mark.parametrize("piece_chars", [100, 65_536])
def test_encode_and_decode_whole_texts(spark, piece_chars):
    encoded = encoding.encode_documents(documents(spark), leaf_chars=50, piece_chars=piece_chars)
    got = {r["doc_id"]: r for r in encoding.decode_documents(encoded).collect()}
    assert len(got) == len(ODD) + 2
    for i, text in enumerate([*ODD, "", "in" * 300]):
        ids = library_ids(text)
        assert bytes(got[i]["ids"]) == ids
        numbers = np.frombuffer(ids, "<u4").tolist()
        assert got[i]["decoded"] == encoder(tokenizer_spec()).library.decode(numbers, skip_special_tokens=False)


def test_packing_places_every_id_once(spark):
    pieces = packing.pack_documents(documents(spark), window=16).toPandas()
    for i, text in enumerate([*ODD, "", "in" * 300]):
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert b"".join(own.ids) == library_ids(text) + np.array([2], "<u4").tobytes()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist()
        assert window.length.sum() <= 16
    assert packing.pack_documents(documents(spark).where("false")).count() == 0


def test_best_level_minimises_the_sum_of_squares():
    pick, size = random.Random(2), 12
    for _ in range(200):
        windows = packing.Windows(size)
        windows.counts[1:size] = [pick.randint(0, 3) for _ in range(size - 1)]
        length = pick.randint(1, size - 1)

        def total(level):
            counts = windows.counts.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < size
            return int((counts**2).sum())

        allowed = [0, *(k for k in range(1, size - length + 1) if windows.counts[k])]
        assert total(windows.best_level(length)) == min(map(total, allowed))


def test_huffman_round_trip_within_the_limit():
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 3000):
        counts = (draw.pareto(0.8, n) * 40).astype(np.int64) + 1
        assert code_lengths(counts, 16).max() <= 16
        lengths = code_lengths(counts)
        assert lengths.max() <= 20 and (0.5**lengths).sum() <= 1
        ids = draw.permutation(5000)[:n]
        said = draw.choice(ids, 1000)
        stream, checkpoints = Code(ids, lengths).encode(said)
        assert (Code(ids, lengths).decode(stream, checkpoints, len(said)) == said).all()


def test_huffman_codes_stay_short_when_all_ids_occur():
    counts = (5e9 / np.arange(1, 49_001) ** 1.4).astype(np.int64) + 1
    share = counts / counts.sum()
    bits = (share * code_lengths(counts)).sum()
    assert bits < 1.02 * -(share * np.log2(share)).sum() + 0.05


def test_token_files_read_back_in_order(spark):
    for docs in (documents(spark), documents(spark).where("false")):
        path = run_folder(spark, "test")
        token_files.write_token_files(docs, path, block_ids=60)
        got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
        before = 0
        for row, text in zip(got, [*ODD, "", "in" * 300]):
            assert row["start"] == before
            assert bytes(row["ids"]) == library_ids(text) + np.array([2], "<u4").tobytes()
            before += len(row["ids"]) // 4
        assert len(got) == docs.count()
