"""Rate-service documents: column-oriented JSON turned into daily rows.

A response body looks like ``{"conversion_rate": {"2021-05-01": 31.1, ...},
"inverse_rate": {...}}``: one object per series, keyed by day.  Bodies are
parsed with ``from_json`` on the executors; a body that is not a JSON object
gives no rows instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_date

SERIES = ("conversion_rate", "inverse_rate")
_STRICT = {"allowSingleQuotes": "false"}


def _is_json(body: Column) -> Column:
    """Whether the whole body is one JSON value.

    ``from_json`` ignores what follows the first value, so the body is read inside an
    array, which must have one element, and inside an object, which must still parse.
    """
    one = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)) == 1
    inside = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "map<string,string>", _STRICT).isNotNull()
    return F.coalesce(one & inside, F.lit(False))


def _documents(body: Column, series: tuple[str, ...]) -> Column:
    """Each series object as ``map<day text, raw value>``; NULL where it is absent or not an object."""
    kind = "struct<" + ",".join(f"`{name}`:map<string,string>" for name in series) + ">"
    return F.when(_is_json(body), F.from_json(body, kind, _STRICT))


def _last_number(entries: Column, key: Column) -> Column:
    """The number under ``key``; of a key that stands several times, the last entry counts."""
    from_end = F.array_position(F.reverse(F.map_keys(entries)), key)
    return F.try_element_at(F.map_values(entries), -F.nullif(from_end, F.lit(0)).cast("int")).try_cast("double")


def document_rows(
    payloads: DataFrame,
    series: tuple[str, ...] = SERIES,
    *,
    keep: tuple[str, ...] = ("fetch_id",),
) -> DataFrame:
    """One row per (fetch, day key) of successful, well-formed rate documents.

    Only ``http_status == 200`` bodies that are JSON objects count.  The day
    keys are the union of the keys of all ``series`` objects in the body;
    each series becomes a ``double`` column, NULL where the object or key is
    absent or the value is JSON null.  Of a key that stands twice in a series the last entry counts.  ``date`` is the key text as written.
    """
    parsed = payloads.where(F.col("http_status") == 200).select(
        *keep, _documents(F.col("body"), series).alias("__top")
    )
    parsed = parsed.select(*keep, *[F.col("__top").getField(n).alias(f"__m_{n}") for n in series])
    keys = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(F.col(f"__m_{n}")), F.array().cast("array<string>")) for n in series])))
    exploded = parsed.select(*keep, *[f"__m_{n}" for n in series], F.explode(keys).alias("date"))
    return exploded.select(
        *keep, "date", *[_last_number(F.col(f"__m_{n}"), F.col("date")).alias(n) for n in series]
    )


def failure_reasons(payloads: DataFrame) -> DataFrame:
    """Fetches that yielded no usable document, with the first reason.

    Reasons in order: ``http_status`` (not 200, or none because the fetch failed), ``empty_body`` (NULL or only
    white space), ``bad_json`` (not valid JSON), ``no_conversion_rate`` (JSON,
    but not an object holding an object under ``conversion_rate``).
    """
    body = F.col("body")
    blank = body.isNull() | body.rlike(r"\A\s*\z")
    rates = _documents(body, ("conversion_rate",)).getField("conversion_rate")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), F.lit("http_status"))
        .when(blank, F.lit("empty_body"))
        .when(~_is_json(body), F.lit("bad_json"))
        .when(rates.isNull(), F.lit("no_conversion_rate"))
    )
    return payloads.select("fetch_id", "url", "http_status", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_daily_rates(payloads: DataFrame, series: str = "conversion_rate") -> DataFrame:
    """The daily rate list: for each day, the value of the latest fetch that has one.

    Candidates are the non-NULL entries of ``series`` in successful JSON
    bodies whose key is a real ``yyyy-MM-dd`` date.  The fetch with the latest
    ``fetched_at`` wins, ties going to the larger ``fetch_id``.  Days without a
    candidate are absent; no day is filled from another.  The choice is a
    ``max_by`` aggregation, combined partially before the shuffle.
    """
    rows = document_rows(payloads, (series,), keep=("fetch_id", "fetched_at"))
    candidates = rows.where(F.col(series).isNotNull() & parse_date(F.col("date")).isNotNull())
    return candidates.groupBy("date").agg(
        F.max_by(F.col(series), F.struct("fetched_at", "fetch_id")).alias(series)
    )


def rate_history(payloads: DataFrame, series: str = "conversion_rate") -> DataFrame:
    """Every number that a fetch gave for a day, oldest fetch first: ``date``, ``history``.

    ``history`` holds ``fetched_at``, ``fetch_id`` and ``rate``, one entry per fetch of that day, so it is as short as the day
    was fetched often.  Its last entry is the rate of ``latest_daily_rates``.
    """
    rows = document_rows(payloads, (series,), keep=("fetch_id", "fetched_at"))
    known = rows.where(F.col(series).isNotNull() & parse_date(F.col("date")).isNotNull())
    entry = F.struct("fetched_at", "fetch_id", F.col(series).alias("rate"))
    return known.groupBy("date").agg(F.array_sort(F.collect_list(entry)).alias("history"))


#: A day in the service's documents is a key, not a field.
ANY_DAY = "*"


def _value_kinds(document, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of the document and of everything in it."""
    if isinstance(document, dict):
        yield path, "object"
        for key, value in document.items():
            yield from _value_kinds(value, f"{path}/{ANY_DAY if _is_day(key) else key}")
    elif isinstance(document, list):
        yield path, "array"
        for value in document:
            yield from _value_kinds(value, f"{path}[]")
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}.get(type(document), "number")


def _is_day(key: str) -> bool:
    try:
        return len(key) == 10 and key.isascii() and dt.date.fromisoformat(key).isoformat() == key
    except ValueError:
        return False


def _not_json(constant: str):
    raise ValueError(constant)  # NaN and infinite numbers, which Python would accept


def _document_fields(body):
    """The distinct fields of a JSON text, NULL for other text."""
    try:
        return sorted(set(_value_kinds(json.loads(body or "", parse_constant=_not_json))))
    except (ValueError, RecursionError):
        return None


def document_fields(payloads: DataFrame) -> DataFrame:
    """Every field and type in the service's successful answers, and when it was seen.

    ``path`` joins the keys from the top by ``/``, with ``*`` for any day and ``[]`` for an array's elements; ``type`` is that of
    the JSON value.  ``fetches``, ``first_fetched`` and ``last_fetched`` tell how many answers had it, and when.  A new or
    vanished row shows that the service changed.  Each document is read once, by a small Python function.
    """
    fields = F.udf(_document_fields, "array<struct<path: string, type: string>>")
    answers = payloads.where("http_status = 200").select("fetched_at", F.explode(fields("body")).alias("field"))
    return answers.groupBy("field.path", "field.type").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")
    )
