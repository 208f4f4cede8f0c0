"""Extract and load jobs: staging extracts, the nightly load, ingestion and backfill.

The shop's database is addressed as a catalog database; here its tables are
the folder's Parquet files registered as external tables (see
``sparkprep.sources.database``), and a JDBC source plugs in through
``read_jdbc`` in the same place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.plans.enrich import catalog_purchases, enrich_staged
from sparkprep.queries.enrichment import ENRICH_PURCHASES_SQL
from sparkprep.queries.rates import EXTRACT_DAILY_RATES_SQL, FETCHED_RATES_SQL
from sparkprep.plans.incremental import load_due_months, month_starts
from sparkprep.plans.load import backfill_by_day, copy_tables, enrich_and_load as nightly_load
from sparkprep.session import run_database, run_folder
from sparkprep.sinks.csv import read_csv, write_csv
from sparkprep.sinks.tables import saved
from sparkprep.sources.database import catalog_table_names, register_file_tables
from sparkprep.sources.schemas import CATALOG_PURCHASES, DAILY_RATES, ENRICHED
from sparkprep.sources.tables import read_table, table_path

SHOP_TABLES = ("audiobooks", "purchases", "purchase_dump", "daily_rates", "rate_payloads", "value_fixes")
BACKFILL_START = dt.date(2020, 7, 1)
BACKFILL_END = dt.date(2021, 6, 30)


def shop_database(spark: SparkSession, folder: str) -> str:
    """Register the folder's tables as the shop's source database; returns its name."""
    db = run_database(spark, "shop")
    register_file_tables(spark, db, {name: table_path(folder, name) for name in SHOP_TABLES})
    return db


def extract_catalog_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read purchases and catalog from the shop database and stage the joined rows.

    The staging extract is a folder of CSV files.  Returns the joined rows, saved
    so that the extract and the result share one join.
    """
    db = shop_database(spark, folder)
    base = run_folder(spark, "staging")
    joined = saved(catalog_purchases(spark.table(f"{db}.purchases"), spark.table(f"{db}.audiobooks")), f"{base}/rows")
    write_csv(joined, f"{base}/catalog_purchases")
    return joined


def merge_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly merge step on staged CSV files, as the job runs it.

    The extract step stages the joined purchases and the daily rate list as
    CSV; the merge reads both with declared schemas, converts prices to baht
    and writes the final CSV files, replacing an earlier output.  Returns the
    final files read back.
    """
    base = run_folder(spark, "nightly")
    staged_purchases, staged_rates, final = f"{base}/catalog_purchases", f"{base}/daily_rates", f"{base}/output"
    joined = catalog_purchases(read_table(spark, folder, "purchases"), read_table(spark, folder, "audiobooks"))
    write_csv(joined, staged_purchases)
    write_csv(read_table(spark, folder, "daily_rates"), staged_rates, one_file=True)
    merged = enrich_staged(read_csv(spark, staged_purchases, CATALOG_PURCHASES), read_csv(spark, staged_rates, DAILY_RATES))
    write_csv(merged, final, mode="overwrite")
    return read_csv(spark, final, ENRICHED)


# The enrichment with the rate list built from the service's responses in place of daily_rates.
ENRICH_AND_LOAD_SQL = ENRICH_PURCHASES_SQL.replace("FROM daily_rates", f"FROM ({EXTRACT_DAILY_RATES_SQL})")


def enrich_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole nightly job: extract, fetch rates, enrich, replace the warehouse table.

    The rate service's responses are the recorded fetches in ``rate_payloads``.
    Returns the table's contents.
    """
    db = shop_database(spark, folder)
    warehouse = run_database(spark, "warehouse")
    table = f"`{warehouse}`.`enriched_purchases`"
    nightly_load(
        spark.table(f"{db}.purchases"),
        spark.table(f"{db}.audiobooks"),
        spark.table(f"{db}.rate_payloads"),
        table,
        staging=run_folder(spark, "staging"),
        warehouse=run_folder(spark, "warehouse"),
    )
    return spark.table(table)


def ingest_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Discover every table of the source database and copy each into the warehouse."""
    db = shop_database(spark, folder)
    warehouse = run_database(spark, "warehouse")
    names = catalog_table_names(spark, db)
    sources = {name.lower(): spark.table(f"`{db}`.`{name}`") for name in names}
    return copy_tables(spark, sources, warehouse, run_folder(spark, "warehouse"))


def backfill_daily_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the enriched output one calendar day at a time over the whole span.

    Returns the output after every day ran, without its ``day`` partition column.
    """
    output = f"{run_folder(spark, 'backfill')}/enriched"
    backfill_by_day(
        read_table(spark, folder, "purchases"),
        read_table(spark, folder, "audiobooks"),
        read_table(spark, folder, "daily_rates"),
        output,
        BACKFILL_START,
        BACKFILL_END,
    )
    return spark.read.parquet(output).drop("day")



EXTRACT_CATALOG_PURCHASES_SQL = """
SELECT p.txn_id, p.timestamp, p.user_id, p.book_id, p.country, p.inserted_at,
       a.Book_Title, a.Book_Subtitle, a.Book_Author, a.Book_Narrator, a.Audio_Runtime, a.Audiobook_Type,
       a.Categories, a.Rating, a.Total_No__of_Ratings, a.Price
FROM purchases p LEFT JOIN audiobooks a ON p.book_id = a.Book_ID
"""

# Every monthly run against all purchases and answers that were there before it.
INCREMENTAL_WAREHOUSE_LOAD_SQL = f"""
WITH f AS ({FETCHED_RATES_SQL}),
m AS (SELECT min(inserted_at) AS low, greatest(max(inserted_at), (SELECT max(fetched_at) FROM rate_payloads)) AS high FROM purchases),
runs AS (SELECT unnest(generate_series(date_trunc('month', low) + INTERVAL 1 MONTH, date_trunc('month', high) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS run_at FROM m),
r AS (SELECT run_at, day, arg_max(rate, (fetched_at, fetch_id)) AS rate FROM runs JOIN f ON fetched_at < run_at GROUP BY ALL),
p AS (SELECT DISTINCT txn_id, CAST(timestamp AS DATE) AS day, inserted_at, Price FROM ({ENRICH_PURCHASES_SQL})),
s AS (SELECT runs.run_at, inserted_at >= runs.run_at - INTERVAL 1 MONTH AS is_new, n.rate, o.rate AS old_rate, Price * n.rate AS thb
      FROM runs JOIN p ON inserted_at < runs.run_at LEFT JOIN r n ON n.run_at = runs.run_at AND n.day = p.day
      LEFT JOIN r o ON o.run_at = runs.run_at - INTERVAL 1 MONTH AND o.day = p.day)
SELECT CAST(run_at AS DATE) AS run_day, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new AND rate IS DISTINCT FROM old_rate) AS repriced,
       count(*) AS purchases, count(*) FILTER (thb IS NULL) AS unpriced, sum(thb) AS thb_revenue
FROM s GROUP BY run_at
"""


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse month by month, each run with what had arrived by then; one row per run.

    The last run takes place on the first of the month after the latest arrival and the latest answer of the rate service.
    """
    purchases, catalog, payloads = (read_table(spark, folder, name) for name in ("purchases", "audiobooks", "rate_payloads"))
    latest = [purchases.agg(F.max("inserted_at")).first()[0], payloads.agg(F.max("fetched_at")).first()[0]]
    latest = max((time for time in latest if time), default=dt.datetime.min)
    until = next(month_starts(latest, dt.datetime.max))
    table = f"`{run_database(spark, 'warehouse')}`.`sales`"
    return load_due_months(purchases, catalog, payloads, table, run_folder(spark, "warehouse"), until)
