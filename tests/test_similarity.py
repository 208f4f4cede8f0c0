"""Misspelling candidates found through deletion neighbourhoods equal a brute-force comparison."""

from __future__ import annotations

from collections import Counter

from sparkprep.operators.similarity import misspelling_candidates
from sparkprep.sources.tables import read_table


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(values, k=2):
    counts = Counter(v for v in values if v is not None)
    out = set()
    for a, na in counts.items():
        for b, nb in counts.items():
            if a != b and nb > na:
                d = levenshtein(a.strip().lower(), b.strip().lower())
                if d <= k:
                    out.add((a, b, d, na, nb))
    return out


def test_matches_brute_force_on_made_up_spellings(spark):
    # Made-up country spellings with case, spacing, accent and typo variants.
    values = ["Japan"] * 5 + ["Japane", "japan", " Japan", "Jpan"] + ["Côte d'Ivoire"] * 3 + ["Cote d'Ivoire"] + [
        "Peru", "Peru", "Perú", "Chad", "Chad", "Iran", "Iraq", "", "  ", None]
    df = spark.createDataFrame([(v,) for v in values], "country string")
    got = {tuple(r) for r in misspelling_candidates(df, "country").collect()}
    assert got == brute_force(values)


def test_matches_brute_force_on_extract(spark, data_root):
    for folder in ("sf0.01", "odd"):
        dump = read_table(spark, f"{data_root}/{folder}", "purchase_dump")
        values = [r[0] for r in dump.select("country").collect()]
        got = {tuple(r) for r in misspelling_candidates(dump, "country").collect()}
        assert got == brute_force(values)


def test_proposed_fixes_pick_the_most_frequent_suggestion(spark, data_root):
    from sparkprep.operators.similarity import proposed_fixes

    dump = read_table(spark, f"{data_root}/odd", "purchase_dump")
    values = [r[0] for r in dump.select("country").collect()]
    pairs = brute_force(values)
    expected = {}
    for cand, sugg, dist, nc, ns in pairs:
        key = (-ns, dist, sugg)
        if cand not in expected or key < expected[cand][0]:
            expected[cand] = (key, sugg)
    got = {r.wrong_value: r.right_value for r in proposed_fixes(misspelling_candidates(dump, "country"), "country").collect()}
    assert got == {c: s for c, (_, s) in expected.items()}
    assert got.get("Japane") == "Japan"
