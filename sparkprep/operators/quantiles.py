"""Exact quantiles without gathering the values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in memory,
and a global quantile is one group, so its final merge runs in one task.
Here, per group:

1. one pass counts each distinct value, combined partially before the shuffle (a
   value repeated a billion times is one row), and writes the counts to the shared folder;
2. approximate cut points split the distinct values into ``ranges`` ranges of
   similar size, and the rows of each range are totalled;
3. a running count inside each range plus the total of the ranges before it ranks
   the values, and those at the requested ranks are kept.

Only bounded metadata reaches the driver: per group, its count, its cut
points and one total per range.  Windows are partitioned by (group, range),
so no task sorts more than one range of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.session import run_folder

DEFAULT_RANGES = 64
_CUT_ACCURACY = 10_000


def _lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]`` as a column, from a literal map."""
    return F.element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), key)


def _ranked(values: DataFrame, value: str, group: str, ranges: int) -> DataFrame:
    """Distinct values per group with the 0-based rank span ``[__before, __upto)`` and group size ``__n``."""
    vals = values.select(F.col(group).alias("__g"), F.col(value).cast("double").alias("__v"))
    path = f"{run_folder(values.sparkSession, 'quantiles')}/counts"
    vals.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__c")).write.parquet(path)
    counts = values.sparkSession.read.parquet(path)
    probs = [i / ranges for i in range(1, ranges)]
    meta = counts.groupBy("__g").agg(
        F.sum("__c").alias("n"), F.percentile_approx("__v", probs, _CUT_ACCURACY).alias("cuts")
    ).collect()
    if not meta:
        return counts.select("__g", "__v", F.lit(0).cast("bigint").alias("__n"), F.lit(0).cast("bigint").alias("__upto"),
                           F.lit(0).cast("bigint").alias("__before"))
    cuts = F.element_at(
        F.create_map(*[x for m in meta for x in (F.lit(m["__g"]), F.array(*[F.lit(c) for c in sorted(set(m["cuts"]))]))]),
        F.col("__g"),
    )
    keyed = counts.withColumn("__r", F.size(F.filter(cuts, lambda c: c <= F.col("__v"))))
    totals = keyed.groupBy("__g", "__r").agg(F.sum("__c").alias("t")).collect()
    offsets, running = {}, {}
    for row in sorted(totals, key=lambda r: (str(r["__g"]), r["__r"])):
        g = row["__g"]
        offsets[f"{g}|{row['__r']}"] = running.get(g, 0)
        running[g] = running.get(g, 0) + row["t"]
    upto = F.sum("__c").over(Window.partitionBy("__g", "__r").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0))
    offset = _lookup(offsets, F.concat_ws("|", F.col("__g").cast("string"), F.col("__r").cast("string")))
    return (
        keyed.withColumn("__upto", upto + offset)
        .withColumn("__before", F.col("__upto") - F.col("__c"))
        .withColumn("__n", _lookup({m["__g"]: m["n"] for m in meta}, F.col("__g")))
    )


def _value_at(rank: Column) -> Column:
    return F.max(F.when((F.col("__before") <= rank) & (rank < F.col("__upto")), F.col("__v")))


def exact_quantiles(
    values: DataFrame,
    value: str,
    qs: list[float],
    names: list[str],
    *,
    by: str | None = None,
    method: str = "linear",
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of column ``by`` (one row per group that has values).

    ``values`` must hold only finite, non-NULL numbers in ``value``.  Columns
    are ``by`` (when given), ``__n`` (the number of values) and one column per
    name.

    * ``method="linear"``: position ``q * (n - 1)`` interpolated between its
      neighbours (1.75, 2.5, 3.25 for 1..4).
    * ``method="lower"``: the smallest value with at least ``q`` of the values
      at or below it (1, 2, 3 for 1..4).

    Groups should be few (for example the columns of a table): their cut
    points and range totals are carried as literals.
    """
    group = by or "__all"
    if by is None:
        values = values.withColumn("__all", F.lit(0))
    ranked = _ranked(values, value, group, ranges)
    n = F.col("__n")
    aggs, finals = [], []
    for i, (q, name) in enumerate(zip(qs, names)):
        if method == "linear":
            pos = F.lit(q) * (n - 1)
            lo, hi = F.floor(pos), F.ceil(pos)
            aggs += [_value_at(lo).alias(f"__lo{i}"), _value_at(hi).alias(f"__hi{i}")]
            frac = pos - F.floor(pos)
            finals.append((F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * frac).alias(name))
        elif method == "lower":
            rank = F.greatest(F.ceil(F.lit(q) * n) - 1, F.lit(0))
            aggs.append(_value_at(rank).alias(f"__lo{i}"))
            finals.append(F.col(f"__lo{i}").alias(name))
        else:
            raise ValueError(f"unknown method {method!r}")
    out = ranked.groupBy("__g", "__n").agg(*aggs).select(F.col("__g").alias(group), "__n", *finals)
    return out.drop("__all") if by is None else out
