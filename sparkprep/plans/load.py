"""Loading jobs: the nightly extract-enrich-load run, table ingestion and daily backfills.

The nightly run extracts its two sources independently and concurrently (the
shop database's purchases with their catalog rows, and the rate service's
documents flattened to a daily list), stages both in the shared folder, then
merges them and replaces the warehouse table in one atomic change.  Staging
lets the merge be rerun without touching the sources again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import wall_clock
from sparkprep.plans.cleanse import cleanse_dump, quarantine_reasons
from sparkprep.plans.enrich import catalog_purchases, enrich_purchases, enrich_staged, price_in_baht, priced_purchases
from sparkprep.sinks.tables import laid_out_by_key, publish_table
from sparkprep.sources.rates import latest_daily_rates


def _concurrently(*jobs):
    """Run independent Spark actions from separate threads; Spark schedules their stages side by side."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for f in [pool.submit(j) for j in jobs]:
            f.result()


def enrich_and_load(
    purchases: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    table: str,
    staging: str,
    warehouse: str,
) -> str:
    """Extract both sources, enrich, and replace ``table`` with the enriched rows.

    ``responses`` are the rate service's responses (``fetch_id``, ``fetched_at``,
    ``http_status``, ``body``).  ``staging`` and ``warehouse`` are shared
    folders.  Running the job again leaves the same rows, never twice as many.
    Returns the folder now holding the table.
    """
    spark = purchases.sparkSession
    extract_path, rates_path = f"{staging}/catalog_purchases", f"{staging}/daily_rates"
    _concurrently(
        lambda: catalog_purchases(purchases, catalog).write.parquet(extract_path),
        lambda: latest_daily_rates(responses).write.parquet(rates_path),
    )
    enriched = enrich_staged(spark.read.parquet(extract_path), spark.read.parquet(rates_path))
    return publish_table(enriched, table, warehouse)


def enriched_from_stage(purchases: DataFrame, catalog: DataFrame, rates: DataFrame, staged: str, root: str) -> DataFrame:
    """The rows of ``enrich_purchases`` for a load that may be stopped and started again.

    The catalog join, the costly part, is kept as the table ``staged`` with its files under ``root``.  That table appears
    only when it is complete; a load that finds it does not join again.  Name a new table for each new load.
    """
    spark = purchases.sparkSession
    if not spark.catalog.tableExists(staged):
        publish_table(priced_purchases(purchases, catalog), staged, root)
    return price_in_baht(spark.table(staged), rates, parse_price=False)


class RowsUnaccounted(Exception):
    """The rows that a load wrote do not add up to the rows it read."""


@dataclass(frozen=True)
class LoadCounts:
    """Where the rows of an extract went, and the folder of those set aside."""

    loaded: int
    repeated: int
    quarantined: int
    quarantine: str


def load_cleaned_dump(dump: DataFrame, fixes: DataFrame, rates: DataFrame, table: str, root: str) -> LoadCounts:
    """Cleanse an analyst's extract and replace ``table`` with its good rows, each once, and their price in baht.

    Rows that fail a load check go to a new folder under ``root`` with their ``reject_reason``.  Of rows that are equal
    in all columns, nulls included, one is loaded.  Both writes count the rows that pass through them.  If loaded, repeated
    and rejected rows do not add up to the extract, for example because it changed meanwhile, the load fails with
    ``RowsUnaccounted`` and the table keeps its contents.
    """
    quarantine = f"{root.rstrip('/')}/quarantine/run-{uuid.uuid4().hex[:12]}"
    checked = quarantine_reasons(cleanse_dump(dump, fixes))
    rejected = F.col("reject_reason").isNotNull()
    count = F.count(F.lit(1))

    read, written = Observation(), Observation()
    checked.observe(read, count.alias("rows"), F.count_if(rejected).alias("rejected")).where(rejected).write.parquet(quarantine)
    once = checked.where(~rejected).groupBy(*dump.columns).agg(count.alias("copies"))
    once = once.observe(written, count.alias("loaded"), F.coalesce(F.sum("copies"), F.lit(0)).alias("copies")).drop("copies")

    def reconcile() -> None:
        if read.get["rows"] != read.get["rejected"] + written.get["copies"]:
            raise RowsUnaccounted(f"read {read.get['rows']} rows, rejected {read.get['rejected']}, accepted {written.get['copies']}")

    publish_table(price_in_baht(once, rates, price_col="price", parse_price=False), table, root, check=reconcile)
    loaded = written.get["loaded"]
    return LoadCounts(loaded, written.get["copies"] - loaded, read.get["rejected"], quarantine)


def copy_tables(spark: SparkSession, sources: dict[str, DataFrame], target_db: str, warehouse: str) -> DataFrame:
    """Copy each ``name: DataFrame`` into ``target_db.name``, replacing earlier copies.

    Copies run concurrently.  Returns ``(table_name, row_count)`` counted from
    the copies.
    """
    def copy(name, df):
        return lambda: publish_table(df, f"`{target_db}`.`{name}`", warehouse)

    _concurrently(*[copy(n, df) for n, df in sources.items()])
    counts = [
        spark.table(f"`{target_db}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in sorted(sources)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def backfill_by_day(
    purchases: DataFrame,
    catalog: DataFrame,
    rates: DataFrame,
    output: str,
    start: dt.date,
    end: dt.date,
    *,
    parallelism: int = 16,
    days: list[dt.date] | None = None,
) -> None:
    """Enrich one calendar day at a time from ``start`` to ``end`` (inclusive).

    Each day's run enriches the purchases of that day and replaces only that
    day's slice of ``output`` (Parquet partitioned by ``day``; a day without
    purchases leaves an empty slice), so a day can be rerun at any time and runs may go in
    any order.  The day filter is a range on ``timestamp`` that reaches the
    Parquet scan.  Up to ``parallelism`` days run at once.

    The catalog is laid out by ``Book_ID`` once, so that a large one is not shuffled again for every day; only the
    day's purchases are.  The purchases of one book on one day meet in one task.
    """
    todo = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)] if days is None else days
    # The plan is built once; each day only adds its filter, which Catalyst pushes
    # below the left joins into the purchases scan.  The lookups' sizes are
    # checked once for all days.
    enriched = enrich_purchases(purchases, laid_out_by_key(catalog, "Book_ID"), rates, rows_per_bucket=None)

    def run(day: dt.date):
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        todays = enriched.where((F.col("timestamp") >= wall_clock(lo)) & (F.col("timestamp") < wall_clock(hi)))
        todays.write.mode("overwrite").parquet(f"{output}/day={day}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for f in [pool.submit(run, d) for d in todo]:
            f.result()
