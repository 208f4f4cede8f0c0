"""Reading the store's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``; known tables are read with their declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
