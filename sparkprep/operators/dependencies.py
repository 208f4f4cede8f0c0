"""Functional dependencies: which columns determine others.

A set of columns determines another one when adding it makes no further distinct rows.  The search goes from small sets to
larger ones.  A set that already determines a column rules out all larger sets for that column, and a set that
identifies rows rules out all larger sets for every column.  Whatever some rows contradict does not hold for all rows either, so
the first rows rule out most candidates, and only the rest is counted, over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = frozenset[str]

# Rows that are compared on their own first, to rule out candidates.
FIRST_ROWS = 20_000


def _hashed(df: DataFrame) -> DataFrame:
    """``df`` with a hash in place of each value, and ``-`` for NULL."""
    return df.select(*(F.coalesce(F.md5(F.col(f"`{name}`").cast("string")), F.lit("-")).alias(name) for name in df.columns))


def _row_hash(names: Iterable[str]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *(F.col(f"`{name}`") for name in sorted(names)))))


def distinct_counts(hashed: DataFrame, sets: Iterable[Columns]) -> dict[Columns, int]:
    """The number of distinct rows in each set of columns, NULL being a value, from one pass over the ``hashed`` values.

    Rows are compared by a 128-bit hash per set, which is all that is shuffled.
    """
    sets = list(sets)
    if not sets:
        return {}
    keys = [F.struct(F.lit(k).alias("number"), _row_hash(names).alias("hash")) for k, names in enumerate(sets)]
    counts = hashed.select(F.inline(F.array(*keys))).distinct().groupBy("number").agg(F.count(F.lit(1)).alias("n"))
    found = {row["number"]: row["n"] for row in counts.collect()}  # one row per set
    return {names: found.get(k, 0) for k, names in enumerate(sets)}


def _contradictions(df: DataFrame) -> Callable[[Columns, str], bool]:
    """A test whether the first rows of ``df`` already show that a set of columns does not determine another column."""
    rows = df.select(*(F.col(f"`{name}`").cast("string").alias(name) for name in df.columns)).limit(FIRST_ROWS).collect()
    values = dict(zip(df.columns, zip(*rows))) if rows else {}

    @cache
    def distinct(names: Columns) -> int:
        return len(set(zip(*(values[name] for name in names)))) if names else 1

    return lambda names, c: bool(rows) and distinct(names | {c}) > distinct(names)


def minimal_dependencies(df: DataFrame) -> list[tuple[tuple[str, ...], str]]:
    """Every column with each smallest set of other columns that determines it, in table order.

    The empty set determines a column that is the same in all rows.  Text is compared exactly, and NULL equals NULL.
    """
    columns, found = df.columns, []
    hashed = _hashed(df).persist()  # read for every size of sets
    different_rows = hashed.select(_row_hash(columns)).distinct().count()
    known = {frozenset(): min(1, len(df.take(1)))}
    contradicted = _contradictions(df)
    determined_by: dict[str, list[Columns]] = {name: [] for name in columns}
    level, keys = [frozenset()], []
    while level:
        open_for = {
            names: [c for c in columns if c not in names and not any(smaller <= names for smaller in determined_by[c])] for names in level
        }
        possible = {names: [c for c in others if not contradicted(names, c)] for names, others in open_for.items()}
        # The sets come first: one that tells all rows apart determines every column, so nothing above it is counted.
        for needed in ({names for names, others in possible.items() if others}, {names | {c} for names, others in possible.items() for c in others}):
            above_key = {names: different_rows for names in needed if any(key <= names for key in keys)}
            known = above_key | known
            counted = distinct_counts(hashed, sorted(needed - known.keys(), key=sorted))
            known |= counted
            keys += [names for names, n in counted.items() if n == different_rows]
        for names, others in possible.items():
            for c in others:
                if known[names | {c}] == known[names]:
                    determined_by[c].append(names)
                    found.append((tuple(sorted(names, key=columns.index)), c))
        # A larger set is worth a look only if none of its columns follows from the others and a column is still open for it.
        larger = {names | {c} for names, others in open_for.items() for c in others if c not in _settled(names, determined_by)}
        level = sorted((names for names in larger if _may_determine(names, columns, determined_by)), key=sorted)
    hashed.unpersist()
    return found


def _settled(names: Columns, determined_by: dict[str, list[Columns]]) -> Columns:
    """The columns that ``names`` or a part of it determines."""
    return frozenset(c for c, sets in determined_by.items() if any(smaller <= names for smaller in sets))


def _may_determine(names: Columns, columns: list[str], determined_by: dict[str, list[Columns]]) -> bool:
    inner = all(c not in _settled(names - {c}, determined_by) for c in names)
    return inner and len(_settled(names, determined_by) | names) < len(columns)
