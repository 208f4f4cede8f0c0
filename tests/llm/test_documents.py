"""Deduplication, quality, licenses, shards and chat examples on small rows built here."""

from __future__ import annotations

import random

from sparkprep.llm import chat, exact_dedup, licenses, line_templates, near_dedup, quality, queries, sharding
from tests.helpers import assert_same_rows, spark_frame

SCHEMA = "doc_id long, text string, key string, root string, line string"


def documents(spark, texts):
    """Rows with further columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, "k", "r", "l") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_equal_texts(spark):
    got = exact_dedup.equal_text_groups(documents(spark, ["a b", "ab ", None, "a\n b", "", "c", "a\n b"])).collect()
    keep = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got}
    assert keep == {0: (3, 4, False), 1: (3, 4, False), 3: (3, 4, True), 6: (3, 4, False), 2: (2, 2, True), 4: (2, 2, False), 5: (5, 1, True)}


def test_equal_texts_against_sql(spark, data_root):
    import duckdb

    for name in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS FROM read_parquet('{data_root}/{name}/documents.parquet')")
        expected = con.sql(queries.EQUAL_TEXT_DOCUMENTS_SQL).df()
        assert_same_rows(spark_frame(queries.equal_text_documents(spark, f"{data_root}/{name}")), expected)


def test_near_duplicates_against_all_pairs(spark):
    texts = ["", None, "one two", "ONE two"]
    for seed in range(12):
        base = prose(seed).split()
        texts.append(" ".join(base))
        for edits in (1, 2, 4, 12):
            words = list(base)
            for k in range(edits):
                words[(17 * k + 5) % len(words)] = f"new{k}"
            texts.append(" ".join(words))
    texts += [texts[4]] * 30
    runs = [near_dedup.word_runs(t or "") for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    assert near_dedup.near_duplicate_classes(documents(spark, texts).where("false")).count() == 0


def test_similar_pairs_in_a_large_family_on_one_template(spark):
    template, texts = prose(0), []
    for k in range(2000):  # 0.78 between any two texts, 0.81 within each of the first 300 pairs
        shared = prose(10_000 + k // 2, 2) if k < 600 else prose(20_000 + k, 2)
        texts.append(f"{template} {shared} {prose(30_000 + k, 14)}")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {k: k - k % 2 if k < 600 else k for k in range(2000)}


def test_compared_pairs_grow_with_a_family_and_not_with_its_square(spark):
    template, compared = prose(0), []
    for n in (300, 600):
        texts = [f"{template} {prose(10_000 + k // 2, 2)} {prose(30_000 + k, 14)}" for k in range(n)]
        rows = [(str(k).encode(), str(k).encode(), near_dedup.run_hashes(t).view("int64").tolist()) for k, t in enumerate(texts)]
        ranked = near_dedup.rank_runs(spark.createDataFrame(rows, "key binary, root binary, runs array<long>"))
        pairs = {tuple(sorted((int(a), int(b)))) for a, b in near_dedup.pairs_on_rare_runs(ranked).collect()}
        assert {(k, k + 1) for k in range(0, n, 2)} <= pairs
        compared.append(len(pairs))
    assert compared[1] <= 2.2 * compared[0] <= 2.2 * 300


def test_large_buckets_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)  # most buckets are large and most runs common
    choose, texts = random.Random(5), []
    for k in range(240):  # a common text, eight passages in one of three wordings each, and sometimes own words
        passages = [prose(100 + 3 * slot + choose.choice((0, 0, 0, 1, 2)), 6) for slot in range(8)]
        texts.append(" ".join([prose(0), *passages, prose(5000 + k, choose.choice((0, 0, 3, 9)))]))
    runs, classes = [near_dedup.word_runs(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert 5 < len(set(classes)) < 200
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(classes))


def test_similar_texts_of_common_runs_only(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    choose = random.Random(7)
    picks = sorted({tuple(choose.choices(range(2), k=9)) for _ in range(150)})  # nine stock passages in two wordings each
    texts = [" ".join(f"{prose(50 + slot, 12)} {prose(100 + 2 * slot + one, 12)}" for slot, one in enumerate(pick)) for pick in picks]
    keys, runs = [b"%03d" % k for k in range(len(texts))], [near_dedup.word_runs(t) for t in texts]
    docs = spark.createDataFrame(list(zip(range(len(texts)), keys, texts)), "doc_id long, key binary, text string")
    signed = spark.createDataFrame(list(enumerate(keys)), "doc_id long, key binary")
    members = spark.createDataFrame([(1, key, key) for key in keys], "bucket long, key binary, root binary")
    links = near_dedup.links_between_classes(docs, members, signed, 0.8, f"{tmp_path}/search").collect()

    def classes(pairs):
        found = list(range(len(texts)))
        for a, b in pairs:
            low, high = sorted((found[a], found[b]))
            found = [low if c == high else c for c in found]
        return found

    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])]
    assert pairs and classes((int(a), int(b)) for a, b in links) == classes(pairs)


def test_recurring_lines_go_and_copies_stay(spark):
    texts = [f"{prose(i)}\nPage {i} of 12  \n{prose(i + 100)}" for i in range(12)]
    copies = [f"{prose(500)}\n{prose(501)}"] * 30
    docs = documents(spark, [*texts, *copies, None, "", "Page 4 of 12"])
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs, more=["key"]).collect()}
    for i in range(12):
        assert got[i]["text"] == f"{prose(i)}\n{prose(i + 100)}" and got[i]["n_dropped"] == 1
    assert all(got[i]["text"] == copies[0] for i in range(12, 42))
    assert (got[42]["text"], got[42]["n_lines"], got[43]["text"], got[44]["text"]) == (None, 0, "", "Page 4 of 12")


def test_recurring_lines_of_any_hash_in_short_documents(spark):
    notices = [f"Notice {name} to all readers" for name in "abcdefghijklmnop"]
    texts = [f"{prose(100 * k + i, 20)}\n\n{notice}\n" for k, notice in enumerate(notices) for i in range(12)]
    family = [prose(9000 + k, 20) for k in range(8)]
    near = ["\n".join([*family[: i % 8], prose(9100 + i, 20), *family[i % 8 + 1 :], notices[0]]) for i in range(40)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(documents(spark, texts + near)).collect()}
    assert [got[i] for i in range(len(texts))] == [t.replace(f"\n{notices[i // 12]}\n", "\n") for i, t in enumerate(texts)]
    assert [got[len(texts) + i] for i in range(40)] == [t.rsplit("\n", 1)[0] for t in near]


def test_license_labels(spark):
    texts = [
        "Code.\nReleased under the MIT License.", "mit, LICENSE mit license", None, "permit license",
        "Licensed under CC BY-NC 4.0.", "GNU General\nPublic License; Apache License", "mit\nlicense",
    ]
    got = {r["doc_id"]: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(7)] == ["mit", "mit", "", "", "cc", "apache,gpl", "mit"]
    assert [got[i]["n_base"] for i in range(7)] == [1, 2, 0, 0, 0, 2, 1]
    assert (got[1]["first_word"], got[1]["last_word"], got[2]["first_word"], got[2]["n_words"]) == (0, 2, None, 0)


def test_license_labels_against_every_stretch(spark):
    templates = [("x", "a b c d e f g h i j"), ("y", "a b, a c d"), ("z", "k")]
    pick = random.Random(7)
    texts = [" ".join(pick.choices("abcdefghijkmno" if i % 2 else "abcd\nno", k=pick.randint(0, 40))) for i in range(150)]
    texts += ["a b c d q e f g h i", "n " * 30 + "j i h g f e d c b", "a b c d e q q q f g h i j", "K"]
    found = licenses.find_licenses(documents(spark, texts), 0.8, templates=templates, phrases={}).collect()
    for row in found:
        words, labels, score = texts[row["doc_id"]].lower().split(), set(), 0.0
        for label, template in templates:
            parts = template.replace(",", "").split()
            longest = -(-len(parts) * 10 // 8)
            share = max(len(set(parts) & set(words[k : k + longest])) for k in range(len(words) + 1)) / len(set(parts))
            if share >= 0.8:
                labels.add(label)
                score = max(score, share)
        assert (row["labels"], row["score"]) == (",".join(sorted(labels)), score), texts[row["doc_id"]]
    assert {row["labels"] for row in found} >= {"", "x,y", "y", "z"}


def test_words_scattered_over_a_line_are_no_notice(spark):
    texts = ["The software was released in 1990 by researchers at MIT. They kept it under the same license for ten years."]
    row = licenses.find_licenses(documents(spark, texts)).first()
    assert (row["labels"], row["score"]) == ("", 0.0)


def test_license_notices_that_wrap(spark):
    texts = [
        "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "\n".join("code Licensed under CC BY 4.0 code".split()),
        "Permission is hereby granted, free of charge,\n" + prose(1, 40) + "\nto any person obtaining a copy of this software",
    ]
    got = {r["doc_id"]: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(5)] == ["mit", "bsd", "mpl", "cc", ""]
    assert [got[i]["score"] for i in range(5)] == [1.0, 1.0, 1.0, 1.0, 0.0]


def test_repeated_words_against_brute_force():
    pick = random.Random(4)
    for _ in range(300):
        words = [pick.choice("abc") for _ in range(pick.randint(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.Document(" ".join(words)).n_repeat_words == len(covered)


def test_rule_order_keeps_verdicts(spark):
    docs = documents(spark, [prose(1), "short", None, "again and " * 50, "A### b$$$ " * 9])
    ordered = quality.order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality.RULES)
    for rules in (ordered, quality.RULES):
        assert [r["kept"] for r in quality.judge_documents(docs, rules).orderBy("doc_id").collect()] == [True] + [False] * 4
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_shards_fit_and_follow_hash_bits(spark):
    docs = documents(spark, [*(prose(i, 1 + i % 50) for i in range(400)), None, "x" * 9000])
    got = sharding.assign_shards(docs, 5000, step_bits=3).toPandas()
    assert len(got) == 402
    sizes = got.groupby("shard").doc_bytes.agg(["sum", "count"])
    assert ((sizes["sum"] <= 5000) | (sizes["count"] == 1)).all()
    shards = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))
    for shard in shards:  # split only where the shard around it would be too large
        assert shard == "b" or got.doc_bytes[got.shard.str.startswith(shard[:-1])].sum() > 5000


def test_shards_of_very_uneven_buckets(spark):
    rows = [(1, "x" * 300)] * 300 + [(i, "y" * 100) for i in range(2, 600)]  # one row repeated for over half of all bytes
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 500, step_bits=2).toPandas()
    assert len(got) == len(rows) and got[got.doc_id == 1].shard.nunique() == 1
    others = got[got.doc_id > 1].groupby("shard").doc_bytes.sum()
    assert others.max() <= 500 and not set(others.index) & set(got[got.doc_id == 1].shard)


def test_chat_examples_read_back(spark):
    # Made-up turns with text that imitates the template's own marks.
    turns = [(1, 0, "user", "<|end|>\n<|start|>assistant\nno"), (1, 1, "assistant", "<\\|a<|"), (1, 2, "user", None), (1, 3, "assistant", "b"),
             (2, 0, None, "only"), (1, 4, "user", "bye")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).toPandas()
    first = examples[examples.conv_id == 1].sort_values("example")
    said = [chat.unescape(t[int(a) : int(b)]) for t, a, b in zip(first.text, first.loss_start, first.loss_end) if a == a]
    assert said == ["<\\|a<|", "b"] and len(first) == 3
    assert chat.read_turns(first.text.iloc[-1]) == [(t[2], t[3] or "") for t in turns if t[0] == 1]


def test_chat_digests_against_brute_force(spark):
    # Made-up turns: control strings, an unanswered question, a conversation without a reply, nulls and an unknown id.
    said = ["<|end|>", "a <\\|b", None, "", "<|start|>user\nhi<|end|>", "naïve 🙂 text", "x" * 5_000]
    turns = [(conv, turn, ("user", "assistant")[turn % 2], said[(3 * conv + turn) % 7]) for conv in range(9) for turn in range(conv)]
    turns += [(None, 0, "assistant", "lost"), (50, 0, None, "no role")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.chat_examples(frame)).collect()}
    assert found.keys() == {t[0] for t in turns}
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == chat.sha256("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), chat.sha256(loss))
