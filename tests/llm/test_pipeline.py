"""The corpus pipeline, stage by stage, on documents with repeated rows, empty texts and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_documents import prose

SCHEMA = "doc_id long, n_lines string, text string, n_dropped long, key string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def sentences(seed, n=12):
    """Made-up prose with stop words and full stops, which the quality rules accept."""
    words = prose(seed, 8 * n).split()
    return " ".join("The " + " of the ".join([" ".join(words[k : k + 4]), " and ".join(words[k + 4 : k + 8])]) + "." for k in range(0, 8 * n, 8))


def documents(spark, rows):
    return spark.createDataFrame([(i, "l", text, 7, "k", len(text or "")) for i, text in rows], SCHEMA)


def kept(stage, spark, rows):
    docs = documents(spark, rows)
    got = STAGES[stage](spark, docs, "")
    assert got.columns == docs.columns
    assert STAGES[stage](spark, docs.where("false"), "").count() == 0
    found = [tuple(r) for r in got.collect()]
    assert all(r[1] == "l" and r[3] == 7 and r[4] == "k" for r in found)
    return sorted(((r[0], r[2], r[5]) for r in found), key=repr)


def test_quality_rules(spark):
    good = sentences(1)
    assert kept("quality rules", spark, [(1, good), (1, good), (2, None), (3, ""), (4, "buy " * 99)]) == [(1, good, len(good))] * 2


def test_line_dedup(spark):
    own = [sentences(10 + i) for i in range(12)]
    rows = [(i, f"{text}\nShare this page") for i, text in enumerate(own)] + [(0, f"{own[0]}\nShare this page"), (20, None), (21, "")]
    expected = [(i, text, len(text)) for i, text in enumerate(own)] + [(0, own[0], len(own[0])), (20, None, None), (21, "", 0)]
    assert kept("line dedup", spark, rows) == sorted(expected, key=repr)


def test_near_dedup(spark):
    one, two, three = sentences(40), sentences(50), sentences(60)
    rows = [(5, one), (4, one + " Changed."), (6, two), (6, two), (7, three), (7, one), (8, None), (9, ""), (8, None)]
    got = kept("near dedup", spark, rows)
    assert [(i, text) for i, text, _ in got] == [(4, one + " Changed."), (6, two), (7, three), (8, None)]


@pytest.mark.parametrize("name", ["odd"])
def test_all_stages(spark, data_root, name):
    windows = corpus_pipeline.run(spark, f"{data_root}/{name}").toPandas()
    assert len(windows) > 0
    for _, pieces in windows.groupby("sequence_id"):
        assert pieces.length.sum() <= 4096
