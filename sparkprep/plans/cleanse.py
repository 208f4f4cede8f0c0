"""The cleansing job for the analysts' purchase extract.

Cleansing types the timestamp, corrects listed misspelt countries and bad
user ids, and fills missing user ids.  It never drops, deduplicates or
reorders rows and keeps the input's column names and order; outliers, NaN and
NULL prices are reported elsewhere, not changed.  Every step is a projection
or a lookup in the fix list, which is broadcast after its size is checked, so
the extract itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import LOWER_ID_PATTERN, matches, parse_timestamp
from sparkprep.operators.cleanse import correct_values, count_violations, fill_missing, fixes_for, is_number

MISSING_USER = "00000000"
PRICE_REVIEW_THRESHOLD = 80.0


def _typed_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` unless it is already a timestamp (cleansing is idempotent)."""
    if dict(df.dtypes)[column].startswith("timestamp"):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df.withColumn(column, parse_timestamp(F.col(column)))


def cleanse_dump(
    dump: DataFrame,
    fixes: DataFrame,
    *,
    ts_col: str = "timestamp",
    user_col: str = "user_id",
    country_col: str = "country",
    missing_user: str = MISSING_USER,
    flags: bool = False,
) -> DataFrame:
    """Cleanse the extract: typed timestamp, corrected country and user id, filled user id.

    With ``flags=True`` two boolean columns, ``__listed_country`` and
    ``__listed_user``, record whether a listed wrong value was replaced.
    """
    typed = _typed_timestamp(dump, ts_col)
    country_flag = "__listed_country" if flags else None
    user_flag = "__listed_user" if flags else None
    fixed = correct_values(typed, country_col, fixes_for(fixes, country_col), flag=country_flag)
    fixed = correct_values(fixed, user_col, fixes_for(fixes, user_col), flag=user_flag)
    return fill_missing(fixed, {user_col: missing_user})


def quality_checks(dump: DataFrame, fixes: DataFrame) -> DataFrame:
    """Violations of each cleansing rule in the raw extract and in its cleansed form.

    Returns ``(stage, rule, violations)`` for stages ``raw`` and ``cleaned``.
    One aggregation pass computes both stages: the cleansed columns are
    derived per row next to the raw ones, and the fix list is looked up
    through broadcast joins.  Rules: ``timestamp_unparsed``, ``user_id_null``,
    ``user_id_invalid``, ``listed_wrong_country``, ``listed_wrong_user_id``,
    ``price_missing`` and ``price_over_80``.
    """
    base = dump.select(*[F.col(c).alias(f"raw_{c}") for c in dump.columns], *dump.columns)
    cleaned = cleanse_dump(base, fixes, flags=True)
    # Look the cleansed values up again: a listed wrong value must not survive.
    probe = cleaned.withColumns({"__probe_country": F.col("country"), "__probe_user": F.col("user_id")})
    probe = correct_values(probe, "__probe_country", fixes_for(fixes, "country"), flag="__clean_listed_country")
    probe = correct_values(probe, "__probe_user", fixes_for(fixes, "user_id"), flag="__clean_listed_user")

    def rules(stage: str, user: str, price: str, listed_country: str, listed_user: str):
        u, p = F.col(user), F.col(price)
        return [
            ((stage, "timestamp_unparsed"), F.col("timestamp").isNull()),
            ((stage, "user_id_null"), u.isNull()),
            ((stage, "user_id_invalid"), u.isNotNull() & ~matches(u, LOWER_ID_PATTERN)),
            ((stage, "listed_wrong_country"), F.col(listed_country)),
            ((stage, "listed_wrong_user_id"), F.col(listed_user)),
            ((stage, "price_missing"), ~is_number(p)),
            ((stage, "price_over_80"), is_number(p) & (p > F.lit(PRICE_REVIEW_THRESHOLD))),
        ]

    all_rules = rules("raw", "raw_user_id", "raw_price", "__listed_country", "__listed_user") + rules(
        "cleaned", "user_id", "price", "__clean_listed_country", "__clean_listed_user"
    )
    return count_violations(probe, all_rules, ("stage", "rule"))


def quarantine_reasons(cleaned: DataFrame, *, reason_col: str = "reject_reason") -> DataFrame:
    """Add the first failed load check of each cleansed row, or NULL when it may be loaded.

    Checks in order: ``bad_timestamp`` (no timestamp), ``bad_user_id`` (not
    eight a-z or 0-9 characters; the fill sentinel passes) and ``bad_price``
    (NULL or NaN).  Countries, book ids and high prices are not checked.
    """
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(~matches(F.col("user_id"), LOWER_ID_PATTERN), F.lit("bad_user_id"))
        .when(~is_number(F.col("price")), F.lit("bad_price"))
    )
    return cleaned.withColumn(reason_col, reason)
