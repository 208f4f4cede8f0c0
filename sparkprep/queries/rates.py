"""Rate-service jobs: flatten documents, report failed fetches, build the daily list, fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.plans.rates import rates_known_at_arrival
from sparkprep.session import run_folder
from sparkprep.sinks.csv import write_csv
from sparkprep.sources import rates
from sparkprep.sources.http import fetch_urls
from sparkprep.sources.tables import read_table


# DuckDB: successful bodies that are JSON objects, with each series object (or NULL).
_DOCUMENTS_SQL = """
d AS (SELECT fetch_id, fetched_at, CAST(body AS JSON) AS j FROM rate_payloads
      WHERE http_status = 200 AND coalesce(json_valid(body), false)
        AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'),
s AS (SELECT fetch_id, fetched_at,
             CASE WHEN json_type(j, '$.conversion_rate') = 'OBJECT' THEN json_extract(j, '$.conversion_rate') END AS cr,
             CASE WHEN json_type(j, '$.inverse_rate') = 'OBJECT' THEN json_extract(j, '$.inverse_rate') END AS ir
      FROM d)
"""


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_payloads")


RATE_PAYLOAD_ROWS_SQL = f"""
WITH {_DOCUMENTS_SQL},
k AS (SELECT fetch_id, cr, ir,
             unnest(list_distinct(list_concat(coalesce(json_keys(cr), []), coalesce(json_keys(ir), [])))) AS date
      FROM s)
SELECT fetch_id, date,
       TRY_CAST(json_extract_string(cr, '$."' || date || '"') AS DOUBLE) AS conversion_rate,
       TRY_CAST(json_extract_string(ir, '$."' || date || '"') AS DOUBLE) AS inverse_rate
FROM k
"""


def rate_payload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetch and day key, with the ``conversion_rate`` and ``inverse_rate`` series."""
    return rates.document_rows(_payloads(spark, folder))


RATE_PAYLOAD_FAILURES_SQL = """
SELECT fetch_id, url, http_status, reason FROM (
  SELECT fetch_id, url, http_status,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'bad_json'
              WHEN (CASE WHEN json_valid(body)
                         THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.conversion_rate') = 'OBJECT',
                                       false) END) THEN NULL
              ELSE 'no_conversion_rate' END AS reason
  FROM rate_payloads)
WHERE reason IS NOT NULL
"""


def rate_payload_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches that yielded no usable rates, with the first reason."""
    return rates.failure_reasons(_payloads(spark, folder))


EXTRACT_DAILY_RATES_SQL = f"""
WITH {_DOCUMENTS_SQL},
k AS (SELECT fetch_id, fetched_at, cr, unnest(json_keys(cr)) AS date FROM s WHERE cr IS NOT NULL),
v AS (SELECT fetch_id, fetched_at, date, TRY_CAST(json_extract_string(cr, '$."' || date || '"') AS DOUBLE) AS rate
      FROM k WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL),
r AS (SELECT date, rate, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) AS pick
      FROM v WHERE rate IS NOT NULL)
SELECT date, rate AS conversion_rate FROM r WHERE pick = 1
"""


def extract_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate list from the service's responses, latest value per day.

    The list is staged as one CSV file with a header, as the nightly job
    hands it to the merge step.  Returns the list.
    """
    daily = rates.latest_daily_rates(_payloads(spark, folder))
    write_csv(daily, f"{run_folder(spark, 'staging')}/daily_rates", one_file=True)
    return daily


def fetch_rate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every rate-service address on the executors; body or error next to each address."""
    return fetch_urls(_payloads(spark, folder), "url", timeout=5.0)


# Every number that an answer gave for a real day.
FETCHED_RATES_SQL = f"""
WITH {_DOCUMENTS_SQL},
k AS (SELECT fetch_id, fetched_at, cr, unnest(json_keys(cr)) AS date FROM s WHERE cr IS NOT NULL),
v AS (SELECT fetch_id, fetched_at, TRY_CAST(date AS DATE) AS day, TRY_CAST(json_extract_string(cr, '$."' || date || '"') AS DOUBLE) AS rate
      FROM k WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
FROM v WHERE rate IS NOT NULL AND day IS NOT NULL
"""

RATE_KNOWN_AT_ARRIVAL_SQL = f"""
WITH {_DOCUMENTS_SQL},
k AS (SELECT fetch_id, fetched_at, cr, unnest(json_keys(cr)) AS date FROM s WHERE cr IS NOT NULL),
v AS (SELECT fetch_id, fetched_at, TRY_CAST(date AS DATE) AS day, TRY_CAST(json_extract_string(cr, '$."' || date || '"') AS DOUBLE) AS rate
      FROM k WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
p AS (SELECT DISTINCT txn_id, timestamp, inserted_at FROM purchases)
SELECT txn_id, timestamp, inserted_at,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (fetched_at <= inserted_at) AS known_fetch_id,
       arg_max(rate, (fetched_at, fetch_id)) FILTER (fetched_at <= inserted_at) AS known_rate,
       arg_max(rate, (fetched_at, fetch_id)) AS latest_rate
FROM p LEFT JOIN (FROM v WHERE rate IS NOT NULL) v ON v.day = CAST(p.timestamp AS DATE)
GROUP BY ALL
"""


def rate_known_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """For each purchase the rate of its day that was known when it arrived, beside today's."""
    return rates_known_at_arrival(read_table(spark, folder, "purchases"), _payloads(spark, folder))


def rate_payload_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and type in the rate service's answers, with when it was seen."""
    return rates.document_fields(_payloads(spark, folder))
