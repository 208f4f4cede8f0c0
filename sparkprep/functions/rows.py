"""Python functions of whole rows, for logic that Spark's expressions cannot state.

This is the slow path: the library's own jobs never use it.  Rows travel to
Python in Arrow batches (a pandas UDF over a struct of the columns), which is
far cheaper than a row-at-a-time UDF, but the function itself still runs once
per row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_rows(
    df: DataFrame,
    name: str,
    fn: Callable[[dict], object],
    return_type: DataType | str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Add column ``name`` holding ``fn(row)`` for each row, ``row`` a dict of ``columns``.

    ``columns`` defaults to all columns; pass only what ``fn`` reads so less
    data crosses to Python.  ``fn`` must be self-contained: it runs on the
    executors.
    """
    cols = columns or df.columns

    @F.pandas_udf(return_type)
    def per_batch(frame: pd.DataFrame) -> pd.Series:
        return pd.Series([fn(rec) for rec in frame.to_dict(orient="records")], index=frame.index)

    return df.withColumn(name, per_batch(F.struct(*[F.col(c) for c in cols])))
