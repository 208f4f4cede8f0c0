"""Recurring lines on pages of mostly boilerplate, templates that share a leaf, and long passages."""

from __future__ import annotations

import random

from sparkprep.llm import line_templates
from tests.llm.test_documents import documents, prose

MENU = ["Home and news", "About this site", "Write to us", "Terms of use", "Your basket", "All rights reserved"]


def cleaned(spark, texts):
    return {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}


def test_menus_of_short_pages_go(spark):
    own = [prose(i, 15 if i % 2 else 40) for i in range(100)]
    got = cleaned(spark, ["\n".join([*MENU[:3], text, *MENU[3:]]) for text in own])
    assert [got[i] for i in range(100)] == own


def test_templates_with_names_in_one_leaf(spark):
    names = [prose(500 + i, 1) for i in range(30)]
    forms = ["Dear readers of {} please sign up for our weekly letter", "Dear readers of {} your orders ship within three working days"]
    bodies = [f"{prose(i)}\n{prose(i + 5000)}" for i in range(60)]
    got = cleaned(spark, [body.replace("\n", f"\n{forms[i % 2].format(names[i // 2])}\n") for i, body in enumerate(bodies)])
    assert [got[i] for i in range(60)] == bodies


def test_long_passages_of_unrelated_documents_go_and_those_of_copies_stay(spark):
    passage = prose(1, 60)
    bodies = [f"{prose(i + 10)}\n{prose(i + 20)}" for i in range(6)]
    original = [prose(40 + i, 60) for i in range(4)]
    copies = ["\n".join(original), "\n".join([*original[:3], original[3] + " edited"]), "\n".join([*original[1:], "moved"])]
    got = cleaned(spark, [*(body.replace("\n", f"\n{passage}\n") for body in bodies), *copies, "once\n" + prose(2, 60)])
    assert [got[i] for i in range(6)] == bodies
    assert [got[i] for i in range(6, 9)] == copies
    assert got[9] == "once\n" + prose(2, 60)


def test_exact_lines_against_brute_force(spark):
    """Documents with much text of their own: a line stays in up to nine of them, and goes when clearly more have it.

    Around ten, documents that also share one of the rarer lines may count as one origin.
    """
    pick = random.Random(11)
    shared = [prose(700 + i, 1 + i % 9) for i in range(40)]
    texts = []
    for i in range(220):
        lines = [prose(1000 + 3 * i + k, 45) for k in range(3)] + [line for k, line in enumerate(shared) if pick.random() < k / 400]
        texts.append("\n".join(pick.sample(lines, len(lines))))
    texts += ["", None, texts[0], texts[0]]
    held = {line: len({t for t in texts if t and line in t.split("\n")}) for line in shared}
    assert sum(n > 15 for n in held.values()) > 5 < sum(n < 10 for n in held.values())
    got = cleaned(spark, texts)
    for i, text in enumerate(texts):
        before, after = ((t or "").split("\n") for t in (text, got[i]))
        assert [line for line in before if held.get(line, 0) < 10] == [line for line in after if held.get(line, 0) < 10]
        assert not [line for line in after if held.get(line, 0) > 15]
