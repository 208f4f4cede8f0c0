"""Every job whose result can be stated in SQL returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from sparkprep.queries import (
    catalog,
    cleansing,
    distributions,
    enrichment,
    exploration,
    loading,
    profiling,
    purchases,
    rates,
)
from tests.helpers import assert_same_rows, duckdb_frame, spark_frame

CASES = [
    (rates.rate_known_at_arrival, rates.RATE_KNOWN_AT_ARRIVAL_SQL),
    (purchases.buyer_retention_cohorts, purchases.BUYER_RETENTION_COHORTS_SQL),
    (purchases.new_buyers_by_day, purchases.NEW_BUYERS_BY_DAY_SQL),
    (purchases.buyer_value_scores, purchases.BUYER_VALUE_SCORES_SQL),
    (purchases.books_bought_together, purchases.BOOKS_BOUGHT_TOGETHER_SQL),
    (loading.incremental_warehouse_load, loading.INCREMENTAL_WAREHOUSE_LOAD_SQL),
    (cleansing.load_cleaned_dump, cleansing.LOAD_CLEANED_DUMP_SQL),
    (enrichment.enrich_purchases, enrichment.ENRICH_PURCHASES_SQL),
    (enrichment.purchases_with_rate, enrichment.PURCHASES_WITH_RATE_SQL),
    (enrichment.daily_thb_revenue, enrichment.DAILY_THB_REVENUE_SQL),
    (enrichment.top_books_by_thb_revenue, enrichment.TOP_BOOKS_BY_THB_REVENUE_SQL),
    (enrichment.days_missing_rate, enrichment.DAYS_MISSING_RATE_SQL),
    (enrichment.category_thb_revenue, enrichment.CATEGORY_THB_REVENUE_SQL),
    (cleansing.suggested_user_id_fixes, cleansing.SUGGESTED_USER_ID_FIXES_SQL),
    (cleansing.cleanse_purchase_dump, cleansing.CLEANSE_PURCHASE_DUMP_SQL),
    (cleansing.parse_dump_timestamps, cleansing.PARSE_DUMP_TIMESTAMPS_SQL),
    (cleansing.correct_countries, cleansing.CORRECT_COUNTRIES_SQL),
    (cleansing.repair_user_ids, cleansing.REPAIR_USER_IDS_SQL),
    (cleansing.fill_missing_users, cleansing.FILL_MISSING_USERS_SQL),
    (cleansing.invalid_user_rows, cleansing.INVALID_USER_ROWS_SQL),
    (cleansing.invalid_users_after_repair, cleansing.INVALID_USERS_AFTER_REPAIR_SQL),
    (cleansing.outlier_books, cleansing.OUTLIER_BOOKS_SQL),
    (cleansing.quality_checks_report, cleansing.QUALITY_CHECKS_SQL),
    (rates.rate_payload_rows, rates.RATE_PAYLOAD_ROWS_SQL),
    (rates.rate_payload_failures, rates.RATE_PAYLOAD_FAILURES_SQL),
    (rates.extract_daily_rates, rates.EXTRACT_DAILY_RATES_SQL),
    (cleansing.quarantine_bad_dump_rows, cleansing.QUARANTINE_BAD_DUMP_ROWS_SQL),
    (cleansing.sql_country_correct, cleansing.SQL_COUNTRY_CORRECT_SQL),
    (cleansing.dedupe_cleaned_dump, cleansing.DEDUPE_CLEANED_DUMP_SQL),
    (cleansing.write_cleaned_parts, cleansing.CLEANSE_PURCHASE_DUMP_SQL),
    (exploration.dump_price_at_least, exploration.DUMP_PRICE_AT_LEAST_SQL),
    (exploration.dump_country_equals, exploration.DUMP_COUNTRY_EQUALS_SQL),
    (exploration.dump_missing_user, exploration.DUMP_MISSING_USER_SQL),
    (exploration.dump_valid_user_rows, exploration.DUMP_VALID_USER_ROWS_SQL),
    (exploration.dump_user_not_rlike, exploration.DUMP_USER_NOT_RLIKE_SQL),
    (exploration.sorted_dump, exploration.SORTED_DUMP_SQL),
    (exploration.dump_first_rows, exploration.DUMP_FIRST_ROWS_SQL),
    (exploration.country_values, exploration.COUNTRY_VALUES_SQL),
    (exploration.first_countries, exploration.FIRST_COUNTRIES_SQL),
    (exploration.sql_dump_scan, exploration.SQL_DUMP_SCAN_SQL),
    (exploration.sql_country_values, exploration.SQL_COUNTRY_VALUES_SQL),
    (profiling.profile_shape, profiling.PROFILE_SHAPE_SQL),
    (profiling.non_null_counts, profiling.NON_NULL_COUNTS_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.price_describe, profiling.PRICE_DESCRIBE_SQL),
    (profiling.dump_summary, profiling.DUMP_SUMMARY_SQL),
    (profiling.country_distinct_count, profiling.COUNTRY_DISTINCT_COUNT_SQL),
    (profiling.user_id_format_counts, profiling.USER_ID_FORMAT_COUNTS_SQL),
    (profiling.profile_purchase_dump, profiling.PROFILE_PURCHASE_DUMP_SQL),
    (distributions.price_box_stats, distributions.PRICE_BOX_STATS_SQL),
    (distributions.price_histogram, distributions.PRICE_HISTOGRAM_SQL),
    (distributions.book_price_grid, distributions.BOOK_PRICE_GRID_SQL),
    (distributions.book_price_correlation, distributions.BOOK_PRICE_CORRELATION_SQL),
    (catalog.catalog_price_amounts, catalog.CATALOG_PRICE_AMOUNTS_SQL),
    (catalog.catalog_price_parse_failures, catalog.CATALOG_PRICE_PARSE_FAILURES_SQL),
    (catalog.outlier_book_review, catalog.OUTLIER_BOOK_REVIEW_SQL),
    (catalog.narrator_catalog_summary, catalog.NARRATOR_CATALOG_SUMMARY_SQL),
    (catalog.catalog_runtime_minutes, catalog.CATALOG_RUNTIME_MINUTES_SQL),
    (purchases.dedupe_purchases, purchases.DEDUPE_PURCHASES_SQL),
    (purchases.repeat_buyer_share, purchases.REPEAT_BUYER_SHARE_SQL),
    (purchases.duplicate_purchase_rows, purchases.DUPLICATE_PURCHASE_ROWS_SQL),
    (purchases.late_purchase_rows, purchases.LATE_PURCHASE_ROWS_SQL),
    (purchases.country_purchase_counts, purchases.COUNTRY_PURCHASE_COUNTS_SQL),
    (purchases.purchases_missing_catalog, purchases.PURCHASES_MISSING_CATALOG_SQL),
    (purchases.purchases_missing_from_dump, purchases.PURCHASES_MISSING_FROM_DUMP_SQL),
    (purchases.incremental_purchase_extract, purchases.INCREMENTAL_PURCHASE_EXTRACT_SQL),
    (loading.extract_catalog_purchases, loading.EXTRACT_CATALOG_PURCHASES_SQL),
    (loading.enrich_and_load, loading.ENRICH_AND_LOAD_SQL),
    (loading.merge_staged_csv, enrichment.ENRICH_PURCHASES_SQL),
    (loading.backfill_daily_enrich, enrichment.ENRICH_PURCHASES_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=lambda v: getattr(v, "__name__", ""))
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(spark_frame(job(spark, path)), duckdb_frame(path, sql))
