"""Reports on buyers: retention by first month, daily active buyers, value scores, and books that share buyers.

The first two start from the distinct days or months in which each buyer bought.  Spark combines these before it
shuffles, so heavy buyers and repeated deliveries send little.  After that every table has one row per calendar
day or month, whatever the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.operators.quantiles import exact_quantiles
from sparkprep.plans.enrich import enrich_purchases
from sparkprep.session import run_folder

WINDOW_DAYS = 28
SCORES = 5
SHARED_BUYERS = 20


def _months_between(first: Column, last: Column) -> Column:
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")


def retention_cohorts(purchases: DataFrame, *, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """How many of each month's new buyers bought again in every later month.

    One row per month with new buyers (``cohort_month``) and whole months since then, up to the last month with a purchase:
    ``months_since``, ``cohort_buyers``, ``active_buyers`` and their share ``retention``.  Months without
    returning buyers are rows with 0.  Purchases without a buyer do not count.
    """
    bought = purchases.where(F.col(user_col).isNotNull()).select(
        F.col(user_col).alias("buyer"), F.trunc(F.col(ts_col), "month").alias("month")
    )
    last_month = bought.agg(F.max("month")).scalar()
    buyers = bought.groupBy("buyer").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = buyers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month")
    active = active.agg(F.count(F.lit(1)).alias("active"))

    # Each cohort's active months as a map, laid out over the calendar.
    cohorts = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"))
    calendar = F.explode(F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    in_month = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0).cast("long"))
    cohort_buyers = F.try_element_at("active", F.col("cohort_month"))
    return cohorts.select("cohort_month", "active", calendar).select(
        "cohort_month",
        _months_between(F.col("cohort_month"), F.col("month")).alias("months_since"),
        cohort_buyers.alias("cohort_buyers"),
        in_month.alias("active_buyers"),
        (in_month / cohort_buyers).alias("retention"),
    )


def daily_buyers(
    purchases: DataFrame, window_days: int = WINDOW_DAYS, *, user_col: str = "user_id", ts_col: str = "timestamp"
) -> DataFrame:
    """Active, new and total buyers per calendar day, days without a purchase included.

    Columns: ``day``; ``buyers`` on that day; ``new_buyers``, who never bought before; ``buyers_<window_days>_days``, each counted
    once over the window that ends with the day; ``buyers_to_date``.  All counts are exact.

    A buyer belongs to the windows of each day from a purchase on until it leaves the window or the next purchase takes over.  So
    each buyer's day adds one to the count and takes one off again later, and running totals over the
    calendar give all windows without counting anyone twice.
    """
    bought = purchases.where(F.col(user_col).isNotNull()).select(F.col(user_col).alias("buyer"), F.to_date(ts_col).alias("day"))
    days = Window.partitionBy("buyer").orderBy("day")
    spans = bought.distinct().select(
        "day",
        (F.row_number().over(days) == 1).cast("long").alias("first"),
        F.least(F.lead("day").over(days), F.date_add("day", window_days)).alias("until"),
    )
    changes = F.array(
        F.struct("day", F.lit(1).alias("buyers"), "first", F.lit(1).alias("change")),
        F.struct(F.col("until").alias("day"), F.lit(0).alias("buyers"), F.lit(0).cast("long").alias("first"), F.lit(-1).alias("change")),
    )
    totals = spans.select(F.inline(changes)).groupBy("day").agg(
        F.sum("buyers").alias("buyers"), F.sum("first").alias("first"), F.sum("change").alias("change")
    )
    span = bought.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    calendar = span.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("day"))
    to_date = Window.orderBy("day")  # one short row per calendar day
    known = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return calendar.join(totals, "day", "left").select(
        "day",
        known("buyers").alias("buyers"),
        known("first").alias("new_buyers"),
        F.sum(known("change")).over(to_date).alias(f"buyers_{window_days}_days"),
        F.sum(known("first")).over(to_date).alias("buyers_to_date"),
    )


def buyer_scores(purchases: DataFrame, catalog: DataFrame, rates: DataFrame, scores: int = SCORES) -> DataFrame:
    """Each buyer's last purchase, purchases and baht spent, each also scored from 1 to ``scores`` (best).

    A score is 1 plus the whole part of ``scores`` times the share of buyers with a strictly lower value, so equal values
    score the same.  Baht are rounded to whole ones for scoring only.  Repeated deliveries and purchases without a
    buyer do not count.

    A buyer reaches a score when their value is above an exact quantile.  So only these few quantiles are computed over all
    buyers, and no task ranks everyone.
    """
    spark, path = purchases.sparkSession, f"{run_folder(purchases.sparkSession, 'buyers')}/totals"
    once = purchases.where("user_id IS NOT NULL").dropDuplicates(["txn_id"])
    enrich_purchases(once, catalog, rates).groupBy("user_id").agg(
        F.max("timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("THBPrice"), F.lit(0.0)).alias("thb_spent"),
    ).write.parquet(path)
    buyers = spark.read.parquet(path)

    wall_clock_micros = F.unix_micros(F.concat(F.col("last_purchase").cast("string"), F.lit("Z")).cast("timestamp"))
    measures = {"recency_score": wall_clock_micros, "frequency_score": F.col("purchases"), "value_score": F.round("thb_spent")}
    values = F.array(*(F.struct(F.lit(name).alias("score"), value.cast("double").alias("value")) for name, value in measures.items()))
    steps = [f"step_{k}" for k in range(1, scores)]
    shares = [k / scores for k in range(1, scores)]
    found = exact_quantiles(buyers.select(F.inline(values)), "value", shares, steps, by="score", method="lower").collect()
    limits = {row["score"]: [row[step] for step in steps] for row in found}  # one row per measure
    score = lambda name, value: sum(((value > limit).cast("int") for limit in limits.get(name, [])), F.lit(1))
    return buyers.select("*", *(score(name, value).alias(name) for name, value in measures.items()))


def books_sharing_buyers(purchases: DataFrame, min_buyers: int = SHARED_BUYERS) -> DataFrame:
    """Pairs of books with at least ``min_buyers`` (at most 64) buyers in common, and how far that exceeds chance.

    Columns: ``book_a`` < ``book_b``; ``buyers_a``, ``buyers_b``, ``buyers_both``; ``lift``, the common buyers over those expected if
    buyers chose both books independently.  Rows without a buyer or a book, and repeated purchases, do not count.

    A buyer of n books has n * n / 2 pairs, which a few buyers of very many books would dominate.  But a pair that reaches the minimum
    must share somebody beside the ``min_buyers - 1`` buyers with most books.  So pairs are formed for all other buyers only, and
    each book remembers in one number which of those few bought it.
    """
    if not 1 <= min_buyers <= 64:
        raise ValueError("min_buyers must lie between 1 and 64")
    spark, folder = purchases.sparkSession, run_folder(purchases.sparkSession, "shared-buyers")
    bought = purchases.where("user_id IS NOT NULL AND book_id IS NOT NULL").select(F.col("user_id").alias("buyer"), F.col("book_id").alias("book"))
    bought.distinct().write.parquet(f"{folder}/bought")
    bought = spark.read.parquet(f"{folder}/bought")

    buyers = bought.groupBy("buyer").agg(F.count(F.lit(1)).alias("books"))
    all_buyers = buyers.count()
    heaviest = [row["buyer"] for row in buyers.orderBy(F.desc("books"), "buyer").limit(min_buyers - 1).collect()]
    is_heavy = F.col("buyer").isin(heaviest)
    bit = sum((F.when(F.col("buyer") == buyer, F.lit(1 << k)).otherwise(F.lit(0)) for k, buyer in enumerate(heaviest)), F.lit(0).cast("long"))
    books = bought.groupBy("book").agg(F.count(F.lit(1)).alias("buyers"), F.sum(bit).alias("heavy")).where(F.col("buyers") >= min_buyers)
    books.write.parquet(f"{folder}/books")
    books = spark.read.parquet(f"{folder}/books")

    others = bought.where(~is_heavy).join(books.select("book"), "book", "left_semi")
    left, right = (others.select("buyer", F.col("book").alias(name)) for name in ("book_a", "book_b"))
    pairs = left.join(right, "buyer").where("book_a < book_b").groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("others"))
    of = lambda side: books.select(*(F.col(name).alias(f"{name}_{side}") for name in ("book", "buyers", "heavy")))
    both = F.col("others") + F.bit_count(F.col("heavy_a").bitwiseAND(F.col("heavy_b")))
    return pairs.join(of("a"), "book_a").join(of("b"), "book_b").withColumn("buyers_both", both).where(F.col("buyers_both") >= min_buyers).select(
        "book_a", "book_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both") * F.lit(float(all_buyers)) / (F.col("buyers_a") * F.col("buyers_b").cast("double"))).alias("lift"),
    )
