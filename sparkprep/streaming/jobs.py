"""Streaming forms of the enrich, cleanse and daily-revenue jobs.

Sources are landing folders read as file streams with declared schemas; the
checkpoint records which files each micro-batch took, so every landed file is
processed exactly once, also across restarts.  The lookups (catalog, daily
rates, fix list) are static tables joined to each micro-batch.  Their files are listed when a
query starts, so schedule runs with ``available_now`` to pick up new days and books.

* ``enrich_stream`` and ``cleanse_stream`` are stateless and append to a
  Parquet folder through the file sink, whose commit log makes the output
  exactly-once.
* ``dedupe_stream`` remembers purchase ids for a while and appends each purchase once.
* ``daily_revenue_stream`` keeps running totals per (day, country) in the
  state store.  The watermark trails the latest purchase time by the allowed
  lateness, so a purchase arriving up to that long after it happened still
  counts in its own day, and older days leave the state.  Each micro-batch
  appends the totals it changed, tagged with its batch id; the current value
  of a group is its row from the latest batch (``current_daily_revenue``).  A
  batch replayed after a failure appends identical rows under the same id,
  so replays never double-count.  ``await_counted`` waits for the query and
  fails when purchases came too late to be counted.

Event-time operators need a zoned timestamp, while purchase times are
wall-clock (``timestamp_ntz``).  The event time is the wall-clock fields read
as UTC, and the day is taken from the wall-clock value, so neither depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkprep.plans.cleanse import cleanse_dump
from sparkprep.plans.enrich import enrich_purchases
from sparkprep.sinks.tables import publish_table
from sparkprep.sources.schemas import PURCHASE_DUMP, PURCHASES


class PurchasesDropped(Exception):
    """Purchases reached a stream after the time that its state covers."""


def _read_landing(spark: SparkSession, landing: str, schema: StructType, fmt: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def _start(df: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def enrich_stream(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    rates: DataFrame,
    output: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    files_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich purchases as their files land, appending enriched rows to ``output``.

    Late purchases are enriched like any other (the rate is that of their own
    day).  ``available_now`` processes what has landed and stops; otherwise
    the query runs every minute.
    """
    purchases = _read_landing(spark, landing, PURCHASES, fmt, files_per_batch)
    return _start(enrich_purchases(purchases, catalog, rates), output, checkpoint, available_now)


def cleanse_stream(
    spark: SparkSession,
    landing: str,
    fixes: DataFrame,
    output: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    files_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Cleanse extract files as they land, appending cleansed rows to ``output``."""
    dump = _read_landing(spark, landing, PURCHASE_DUMP, fmt, files_per_batch)
    return _start(cleanse_dump(dump, fixes), output, checkpoint, available_now)


def dedupe_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    lateness: str = "1 day",
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each purchase to ``output`` once, however often it is delivered.

    Purchases are taken in order of arrival (``inserted_at``), which all copies of one share, so it does not matter how long
    ago they happened.  The state remembers a purchase until arrivals are ``lateness`` past it, and the
    checkpoint keeps the state over restarts.  Files may land up to ``lateness`` out of order; wait with ``await_counted``,
    which notices purchases that came later and were dropped.
    """
    purchases = _read_landing(spark, landing, PURCHASES, fmt, files_per_batch)
    timed = purchases.withColumn("arrived", _utc_event_time(F.col("inserted_at"))).withWatermark("arrived", lateness)
    return _start(timed.dropDuplicatesWithinWatermark(["txn_id"]).drop("arrived"), output, checkpoint, available_now)


def _utc_event_time(ts: Column) -> Column:
    """The wall-clock fields of ``ts`` as a zoned timestamp in UTC (whole seconds)."""
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )


def daily_revenue_stream(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    rates: DataFrame,
    output: str,
    checkpoint: str,
    *,
    lateness: str = "21 days",
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain purchases and revenue per (day, country) from the purchase stream.

    Purchases arriving up to ``lateness`` after they happened count in the
    day they happened.  Read the current totals with ``current_daily_revenue``.

    All files that have landed form one micro-batch, because the watermark moves between
    batches: ``files_per_batch`` is safe only when files are taken in order of arrival time.  Wait with
    ``await_counted``, which notices purchases that were dropped.
    """
    purchases = _read_landing(spark, landing, PURCHASES, fmt, files_per_batch)
    enriched = enrich_purchases(purchases, catalog, rates).withColumn("event_time", _utc_event_time(F.col("timestamp")))
    totals = (
        enriched.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("window"), F.to_date("timestamp").alias("day"), "country")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("Price").alias("usd_revenue"),
            F.sum("THBPrice").alias("thb_revenue"),
        )
        .drop("window")
    )

    def append_changed(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(output)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append_changed)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def await_counted(query: StreamingQuery, poll_seconds: float = 10) -> None:
    """Wait until ``query`` ends; stop it and raise ``PurchasesDropped`` once its watermark has dropped rows."""
    ended = False
    while not ended:
        ended = query.awaitTermination(poll_seconds)
        dropped = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
        if dropped:
            query.stop()
            raise PurchasesDropped(f"{dropped} purchases or groups of them came later than the allowed lateness")


def current_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per (day, country) written by ``daily_revenue_stream``."""
    changes = spark.read.parquet(output)
    latest = changes.groupBy("day", "country").agg(
        F.max_by(F.struct("purchases", "usd_revenue", "thb_revenue"), F.col("batch_id")).alias("t")
    )
    return latest.select("day", "country", "t.purchases", "t.usd_revenue", "t.thb_revenue")


def publish_daily_revenue(spark: SparkSession, output: str, table: str, root: str) -> str:
    """Replace ``table`` with the current totals, so readers need not scan every batch's changes.

    The change log keeps growing with each micro-batch; running this from time
    to time gives dashboards a compact table, swapped in atomically (see
    ``sparkprep.sinks.tables.publish_table``).  Returns the new table folder.
    """
    return publish_table(current_daily_revenue(spark, output), table, root)
