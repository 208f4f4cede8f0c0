"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

from sparkprep.llm import queries, repetition


def every_run(words, min_copies=4, min_words=6):
    """Runs found by trying all periods from every place."""
    n, found = len(words), []
    smallest = lambda part: next(q for q in range(1, len(part) + 1) if part[q:] == part[:-q])
    for period in range(1, n // min_copies + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, min_copies * period) and smallest(words[start : start + length]) == period:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_words(pick):
    words = []
    for _ in range(pick.randint(0, 5)):
        unit = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(1, 12))
        if pick.random() < 0.3:
            unit = unit * pick.randint(1, 5) + [pick.choice("ab")]
        words += (unit * 9)[: pick.randint(1, 8 * len(unit))]
    return words


def test_runs_against_every_period():
    pick = random.Random(7)
    for _ in range(1500):
        words = repeating_words(pick)
        for copies, least in ((4, 6), (5, 1)):
            numbers = repetition.numbered([w.encode() for w in words])
            assert repetition.periodic_runs(numbers, copies, least) == every_run(words, copies, least)


def test_runs_of_documents(spark):
    texts = ["a b " * 4 + "c", None, "", "\x1cx " * 7, "no run here", "w " * 3000, "a b " * 4 + "c"]
    schema = "doc_id long, text string, runs string, words string"  # names that the result uses too
    docs = spark.createDataFrame([(i // 2 if i < 2 else i, t, "r", "w") for i, t in enumerate(texts)], schema)
    got = sorted((r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repetition.find_periodic_runs(docs).collect())
    assert got == [
        (0, 0, [], ""), (0, 9, [(0, 8, 2)], "a b c"), (2, 0, [], ""), (3, 7, [(0, 7, 1)], "\x1cx"),
        (4, 3, [], "no run here"), (5, 3000, [(0, 3000, 1)], "w"), (6, 9, [(0, 8, 2)], "a b c"),
    ]
    assert repetition.find_periodic_runs(docs.where("false")).count() == 0


def test_longest_run_takes_smallest_start(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b"), (2, "c")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in queries.periodic_run_digests(docs).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 6, 1, 6000]
    assert [got[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
