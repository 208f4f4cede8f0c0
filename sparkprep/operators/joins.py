"""Lookup joins: attach a keyed table or a daily series to a fact table.

Both joins are left joins, so no fact row is ever lost, and the right side is
expected to be unique on its key (duplicates multiply rows, as in any join,
and are never removed silently).

How the lookup side travels is left to Spark, which broadcasts it below its
limit in bytes (``spark.sql.autoBroadcastJoinThreshold``).  Above that the join
shuffles, and keys that hold very many left rows (one best-selling book may hold
a tenth of all purchases) are spread so that no single task receives all their
rows.  Only a daily series, one short row per day, is hinted for broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_date

# Largest side, in short rows, that is hinted for broadcast.
DEFAULT_BROADCAST_ROWS = 200_000

# Left rows of one key that may meet in one bucket of a shuffle join.
ROWS_PER_BUCKET = 1_000_000
MOST_CROWDED_KEYS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Meant for lists of short rows, such as daily rates and known fixes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def crowded_keys(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[tuple]:
    """Keys with more than ``rows_per_bucket`` rows, each with the number of buckets its rows need.

    NULL counts as a key.  In very large tables a bucket holds a ten-thousandth of all rows instead, so
    at most 10,000 keys are returned.  Rows are counted per key with partial aggregation,
    reading only ``key``.
    """
    total = df.select(key).count()
    most = max(rows_per_bucket, total // MOST_CROWDED_KEYS)
    if total <= most:
        return []
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    return [(r[key], -(-r["n"] // most)) for r in counts.collect()]


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    *,
    how: str = "left",
    null_safe: bool = False,
    rows_per_bucket: int | None = ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach the columns of ``dim`` to each row of ``df`` by ``df[left_on] = dim[right_on]``.

    The left key is dropped and the right key kept, which also handles keys
    whose names differ only by case (``book_id`` and ``Book_ID``).  An
    unmatched row keeps NULL in every ``dim`` column.  Other column names that
    collide are suffixed ``_x`` (left) and ``_y`` (right).  ``null_safe``
    matches a NULL key to a NULL key.

    Rows of a key with more than ``rows_per_bucket`` rows, NULL included, are spread over
    buckets by a hash of the whole row (deterministic, so retried tasks send rows to the same
    place), and the key's ``dim`` row is copied once per bucket.  Pass None where no
    key can hold that many rows, for example after an aggregation; streams are never spread.
    """
    left_names = {c.lower() for c in df.columns if c != left_on}
    right_names = {c.lower() for c in dim.columns if c != right_on}
    clash = left_names & right_names
    if clash:
        df = df.withColumnsRenamed({c: f"{c}_x" for c in df.columns if c.lower() in clash})
        dim = dim.withColumnsRenamed({c: f"{c}_y" for c in dim.columns if c.lower() in clash})
    crowded = [] if rows_per_bucket is None or df.isStreaming else crowded_keys(df, left_on, rows_per_bucket)
    if crowded:
        key_type = df.schema[left_on].dataType.simpleString()
        buckets = F.broadcast(df.sparkSession.createDataFrame(crowded, f"__crowded {key_type}, __buckets long"))
        row_hash = F.xxhash64(*df.columns)
        df = df.join(buckets, df[left_on].eqNullSafe(buckets["__crowded"]), "left").withColumn(
            "__bucket_l", F.coalesce(F.pmod(row_hash, "__buckets"), F.lit(0))
        ).drop("__crowded", "__buckets")
        dim = dim.join(buckets, dim[right_on].eqNullSafe(buckets["__crowded"]), "left").withColumn(
            "__bucket_r", F.explode(F.sequence(F.lit(0), F.coalesce("__buckets", F.lit(1)) - 1))
        ).drop("__crowded", "__buckets")
    cond = df[left_on].eqNullSafe(dim[right_on]) if null_safe else df[left_on] == dim[right_on]
    if crowded:
        cond = cond & (df["__bucket_l"] == dim["__bucket_r"])
    return df.join(dim, cond, how).drop(df[left_on]).drop("__bucket_l", "__bucket_r")


def join_by_day(
    df: DataFrame,
    series: DataFrame,
    ts_col: str,
    date_col: str,
    value_cols: list[str],
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach the values of a daily series for the exact calendar day of ``ts_col``.

    ``series[date_col]`` is ``yyyy-MM-dd`` text; rows whose text is not a real
    date are ignored.  The day of a ``timestamp_ntz`` is its wall-clock date,
    never shifted by the session zone.  A day missing from the series gives
    NULL values: no value is borrowed from a neighbouring day.  The series has
    one row per day, so it is broadcast after its size is checked.
    """
    day = "__sparkprep_day"
    days = series.select(parse_date(F.col(date_col)).alias(day), *value_cols).where(F.col(day).isNotNull())
    days = broadcast_if_small(days, broadcast_rows)
    keyed = df.withColumn(day, F.to_date(F.col(ts_col)))
    return keyed.join(days, day, "left").drop(day)


def convert_currency(df: DataFrame, amount: str, rate: str, out: str) -> DataFrame:
    """Add ``out = amount * rate``, unrounded; NULL when either is NULL."""
    return df.withColumn(out, F.col(amount) * F.col(rate))
