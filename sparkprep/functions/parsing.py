"""Parsing of raw text columns into typed values.

Every function returns a ``Column`` built from Spark's own expressions, so it
runs inside whole-stage code generation.  Dirty input gives NULL, never an
error, unless ``strict=True`` is passed.  Patterns use ``\\A`` and ``\\z`` so
that a trailing newline never passes as part of a whole-value match (Java's
``$`` would accept one).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whole-value shapes, as Java regular expressions.
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_SHAPE = r"\A[0-9]+(\.[0-9]+)?\z"
# User ids: exactly eight ASCII lower-case letters or digits (the required
# format), and the looser eight letters-of-either-case-or-digits.
LOWER_ID_PATTERN = r"\A[a-z0-9]{8}\z"
MIXED_ID_PATTERN = r"\A[A-Za-z0-9]{8}\z"
# Free-text running time: an optional "<n> hr|hrs", an optional "and", an optional
# "<n> min|mins", at least one of the two parts, words separated by one or more
# spaces, case-insensitive.  The hours are group 1, the minutes group 2 or 3.
RUNTIME_SHAPE = r"(?i)\A(?:([0-9]+) +hrs?(?: +and)?(?: +([0-9]+) +mins?)?|(?:and +)?([0-9]+) +mins?)\z"
_SURROUNDING_SPACE = r"\A\s+|\s+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strictly(parsed: Column, raw: Column, what: str) -> Column:
    """Raise when ``raw`` is present but ``parsed`` is NULL."""
    return F.when(raw.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw.cast("string")))
    )


def parse_timestamp(c: ColumnOrName, strict: bool = False) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to a wall-clock ``timestamp_ntz``.

    The session time zone never shifts the value.  Other shapes (``n/a``,
    slashes, a ``T`` separator, fractions) and impossible dates or times give
    NULL.
    """
    raw = _col(c)
    parsed = F.when(raw.rlike(TIMESTAMP_SHAPE), raw.try_cast("timestamp_ntz"))
    return _strictly(parsed, raw, "timestamp") if strict else parsed


def parse_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Text ``yyyy-MM-dd`` naming a real calendar day to a ``date``; else NULL."""
    raw = _col(c)
    parsed = F.when(raw.rlike(DATE_SHAPE), raw.try_cast("date"))
    return _strictly(parsed, raw, "date") if strict else parsed


def parse_amount(c: ColumnOrName, symbol: str = "$", strict: bool = False) -> Column:
    """Money text to a ``double``.

    Every ``symbol`` is removed and surrounding white space ignored; what is
    left must be digits, optionally followed by ``.`` and digits.  Anything
    else (``Free``, thousands separators, empty text) gives NULL.
    """
    raw = _col(c)
    bare = F.regexp_replace(F.replace(raw, F.lit(symbol), F.lit("")), _SURROUNDING_SPACE, "")
    parsed = F.when(bare.rlike(AMOUNT_SHAPE), bare.try_cast("double"))
    return _strictly(parsed, raw, "amount") if strict else parsed


def runtime_minutes(c: ColumnOrName) -> Column:
    """Running time text such as ``11 hrs and 5 mins`` to whole minutes (``bigint``).

    An absent hour or minute part counts 0; text with neither part, any other
    text, or NULL gives NULL.
    """
    raw = _col(c)
    hours = F.regexp_extract(raw, RUNTIME_SHAPE, 1)
    minutes = F.concat(F.regexp_extract(raw, RUNTIME_SHAPE, 2), F.regexp_extract(raw, RUNTIME_SHAPE, 3))
    total = F.try_add(
        F.try_multiply(F.coalesce(F.nullif(hours, F.lit("")).try_cast("bigint"), F.lit(0)), F.lit(60)),
        F.coalesce(F.nullif(minutes, F.lit("")).try_cast("bigint"), F.lit(0)),
    )
    return F.when(raw.rlike(RUNTIME_SHAPE), total.cast("bigint"))


def matches(c: ColumnOrName, pattern: str) -> Column:
    """True when the value matches ``pattern``; False for NULL."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def finite(c: ColumnOrName) -> Column:
    """True for a present number that is neither NaN nor infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def timestamp_text(c: ColumnOrName) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text, with no zone shift.

    Casting a ``timestamp_ntz`` to text never consults the session zone
    (``date_format`` would); fractions of a second are cut off.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, free of any zone conversion.

    ``F.lit(datetime)`` makes a zoned timestamp, which shifts when compared
    with wall-clock columns in a session whose zone differs from the driver's.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
