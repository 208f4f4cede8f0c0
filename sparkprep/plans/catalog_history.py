"""A history of the catalog: every version of every book, with the days between which it was valid.

Past purchases can then be explained with the prices and details of their time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.sinks.tables import publish_table


class DeliveryOutOfOrder(ValueError):
    """A delivery is older than one that the history already holds."""


def load_delivery(delivery: DataFrame, table: str, day: dt.date, root: str, *, key: str = "Book_ID") -> None:
    """Bring the history ``table`` up to date with a full catalog delivered on ``day``; create it if absent.

    The table has the delivery's columns, ``valid_from``, and ``valid_to``, which is null for rows of the latest delivery.  A new or
    changed row starts a version; a changed or missing one ends its version on ``day``.  Values are compared exactly, null equal
    to null.  ``key`` must be unique and not null in a delivery.

    Loading the latest delivery again changes nothing.  Another delivery of the same day replaces the first.  An older one raises
    ``DeliveryOutOfOrder``.  Open versions and the delivery meet in one join by key; readers see the history before or after it.
    """
    spark = delivery.sparkSession
    today, never = F.lit(day), F.lit(None).cast("date")
    version = lambda side, start, end: F.struct(*(F.col(f"{side}.{name}") for name in delivery.columns), start.alias("valid_from"), end.alias("valid_to"))
    if not spark.catalog.tableExists(table):
        publish_table(delivery.alias("new").select(F.inline(F.array(version("new", today, never)))), table, root)
        return

    history = spark.table(table)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is not None and day < latest:
        raise DeliveryOutOfOrder(f"the history of {table} reaches {latest}, the delivery is of {day}")

    old, new = history.where("valid_to IS NULL").alias("old"), delivery.alias("new")
    met = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    had, has = F.col(f"old.{key}").isNotNull(), F.col(f"new.{key}").isNotNull()
    same = reduce(lambda a, b: a & b, (F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in delivery.columns))
    versions = F.array(
        F.when(same, version("old", F.col("old.valid_from"), never)),
        F.when(had & ~same & (F.col("old.valid_from") < today), version("old", F.col("old.valid_from"), today)),
        F.when(has & ~same, version("new", today, never)),
    )
    current = met.select(F.inline(F.array_compact(versions)))
    publish_table(history.where("valid_to IS NOT NULL").unionByName(current), table, root)
