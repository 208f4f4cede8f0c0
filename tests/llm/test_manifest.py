"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

from sparkprep.llm import manifest
from sparkprep.session import run_folder

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, hash string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(nodes, fanout):
    """The last node above a list of (digest, members) and every member's siblings on the way."""
    nodes, siblings = [(digest, [k]) for k, digest in enumerate(nodes)], {k: "" for k in range(len(nodes))}
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for own, (_, members) in enumerate(run):
                for k in members:
                    siblings[k] += "".join(digest for other, (digest, _) in enumerate(run) if other != own)
            parents.append((sha("".join(digest for digest, _ in run)), [k for _, members in run for k in members]))
        nodes = parents
    return nodes[0][0], siblings


def tree(rows, fanout):
    """Leaf, group digest, root and joined siblings of each row."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    within = {g: fold([leaf(r) for r in groups[g]], fanout) for g in names}
    root, above = fold([within[g][0] for g in names], fanout)
    return sorted(
        (r[0], leaf(r), within[g][0], root, within[g][1][k] + above[n])
        for n, g in enumerate(names) for k, r in enumerate(groups[g])
    )


def joined(proof):
    return "".join(step["before"] + step["after"] for step in proof)


def test_proofs_against_a_plain_tree(spark):
    pick = random.Random(3)
    langs = ["en"] * 30 + ["de", "fr", None, "", "é", "zz", "x1", "x2", "x3", "x4", "one"]
    rows = [(k, pick.choice(["a", None, "ü"]), pick.choice(langs[:-1]), pick.choice([k, None]), pick.choice(["A text", "", None, "ß 🙂"]), "p", "h") for k in range(300)]
    rows += [(1000, "s", "one", 1, "alone", "p", "h"), rows[5], (5, "other", "en", 1, "same id", "p", "h")]
    for fanout in (8, 3):
        path = run_folder(spark, "manifest-test")
        manifest.write_manifest(spark.createDataFrame(rows, SCHEMA), path, fanout=fanout)
        changed = [(*r[:4], "changed" if r[0] % 7 == 1 else r[4], *r[5:]) for r in rows if r[0] != 8]
        got = manifest.verify_documents(spark.createDataFrame(changed, SCHEMA), path).collect()
        assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], joined(r["proof"])) for r in got) == tree(rows, fanout)
        for r in got:
            if r["doc_id"] != 5:  # stands three times, with two texts
                assert r["verified"] == (r["doc_id"] != 8 and r["doc_id"] % 7 != 1), r["doc_id"]
        assert [r["folded_root"] for r in got if r["doc_id"] == 8] == [None]


def test_small_datasets(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "text", "p", "h")], SCHEMA)
    path = run_folder(spark, "manifest-test")
    manifest.write_manifest(one, path)
    row = manifest.verify_documents(one, path).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof"] == [] and row["verified"]
    path = run_folder(spark, "manifest-test")
    manifest.write_manifest(one.where("false"), path)
    assert manifest.root_digest(spark, path) is None
    assert manifest.verify_documents(one, path).count() == 0
