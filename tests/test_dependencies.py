"""Dependencies between columns against a comparison of every set of columns."""

from __future__ import annotations

import random
from itertools import combinations

from sparkprep.operators import dependencies
from sparkprep.queries import catalog
from sparkprep.sources.tables import read_table


def every_dependency(rows, columns):
    found = set()
    for size in range(len(columns)):
        for names in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - set(names):
                smaller = any((part, c) in found for k in range(size) for part in combinations(names, k))
                if not smaller and len({tuple(r[k] for k in names) for r in rows}) == len({(*(r[k] for k in names), r[c]) for r in rows}):
                    found.add((names, c))
    return {(tuple(columns[k] for k in names), columns[c]) for names, c in found}


def test_against_every_set_of_columns(spark):
    pick, columns = random.Random(2), ["b", "a", "d.x", "c", "e"]
    schema = "b string, a int, `d.x` string, c int, e string"
    for n in (0, 1, 6, 25):
        rows = [(pick.choice(["", None, "x"]), pick.randint(0, n), pick.choice("pq"), pick.randint(0, 3), "same") for _ in range(n)]
        found = dependencies.minimal_dependencies(spark.createDataFrame(rows, schema))
        assert len(found) == len(set(found)) and set(found) == every_dependency(rows, columns)


def test_sets_above_a_key_are_not_counted(spark, monkeypatch):
    counted, count = [], dependencies.distinct_counts
    monkeypatch.setattr(dependencies, "distinct_counts", lambda df, sets: counted.extend(sets) or count(df, sets))
    rows = [(i, i % 2, i % 3, i % 5) for i in range(30)]
    found = dependencies.minimal_dependencies(spark.createDataFrame(rows, "id int, a int, b int, c int"))
    assert found == [(("id",), "a"), (("id",), "b"), (("id",), "c"), (("a", "b", "c"), "id")]
    assert not [names for names in counted if "id" in names and len(names) > 2]


def test_only_what_the_first_rows_allow_is_counted(spark, monkeypatch):
    counted, count = [], dependencies.distinct_counts
    monkeypatch.setattr(dependencies, "distinct_counts", lambda df, sets: counted.extend(sets) or count(df, sets))
    monkeypatch.setattr(dependencies, "FIRST_ROWS", 20)
    # b follows from a in the first rows only; c follows from a in all rows.
    rows = [(i % 5, i % 5 if i < 20 else i % 7, i % 5 // 2, i % 2) for i in range(70)]
    found = dependencies.minimal_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int").coalesce(1))
    assert set(found) == every_dependency(rows, ["a", "b", "c", "d"])
    assert {"a", "b"} in counted and {"d"} not in counted


def test_catalog(spark, data_root):
    for folder in ("sf0.001", "odd"):
        books = read_table(spark, f"{data_root}/{folder}", "audiobooks")
        got = {tuple(r) for r in catalog.catalog_dependencies(spark, f"{data_root}/{folder}").collect()}
        expected = every_dependency([tuple(r) for r in books.collect()], books.columns)
        assert got == {(", ".join(names), c) for names, c in expected}
