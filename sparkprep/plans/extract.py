"""Incremental extraction of a table that only grows, by a high-water mark.

The mark is the largest arrival time (``inserted_at``) already extracted.
Each run reads the stored mark, extracts the rows that arrived strictly after
it into a new folder, and only after that write succeeded appends the new mark
(with the folder it belongs to) to the mark log.  A run that fails before that
append leaves the log unchanged, so the next run extracts the same rows again;
its unreferenced folder is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import wall_clock

MARK_SCHEMA = "mark timestamp_ntz, previous timestamp_ntz, extract_path string, stored_at timestamp_ntz"


@dataclass(frozen=True)
class ExtractRun:
    previous_mark: dt.datetime | None
    new_mark: dt.datetime | None
    path: str


def stored_mark(spark: SparkSession, marks_path: str) -> dt.datetime | None:
    """The latest mark in the log at ``marks_path``, or None when nothing was stored yet."""
    try:
        log = spark.read.schema(MARK_SCHEMA).parquet(marks_path)
        return log.agg(F.max("mark")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_mark(spark: SparkSession, marks_path: str, mark: dt.datetime, previous=None, extract_path=None) -> None:
    """Append a mark to the log (one small file per run)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(mark, previous, extract_path, now)]
    spark.createDataFrame(row, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(marks_path)


def incremental_extract(
    rows: DataFrame,
    marks_path: str,
    extracts_path: str,
    *,
    arrival_col: str = "inserted_at",
    initial_mark: dt.datetime | None = None,
) -> ExtractRun:
    """Extract the rows that arrived after the stored mark, then advance the mark.

    Rows arriving at or before the mark belong to earlier runs, even when
    their event time is later.  With no stored mark, ``initial_mark`` is used
    (None extracts everything).  Returns the run's marks and extract folder.
    """
    spark = rows.sparkSession
    previous = stored_mark(spark, marks_path) or initial_mark
    new_rows = rows if previous is None else rows.where(F.col(arrival_col) > wall_clock(previous))
    path = f"{extracts_path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    new_rows.write.mode("errorifexists").parquet(path)
    written_max = spark.read.parquet(path).agg(F.max(arrival_col)).first()[0]
    new_mark = written_max or previous
    if new_mark is not None:
        store_mark(spark, marks_path, new_mark, previous, path)
    return ExtractRun(previous, new_mark, path)
