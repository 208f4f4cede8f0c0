"""Source databases: JDBC tables read in parallel, or a catalog database of file tables.

A JDBC read without bounds is a single task; ``read_jdbc`` splits the read on
a numeric column into ``num_partitions`` ranges, taking the bounds from the
database when they are not given.  Filters and column selections applied to
the result are pushed into the database's query.

``register_file_tables`` exposes files (for example a nightly dump of the
shop's database) as a catalog database of external tables, so the same jobs
can list and read a source database without a database server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table (or a parenthesised query with an alias) over JDBC.

    Credentials come in ``properties`` and are passed to the driver only.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .option("url", url)
                .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                .options(**(properties or {}))
                .load()
                .first()
            )
            lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        if lower_bound is not None and upper_bound is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound + 1)
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def jdbc_table_names(spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None) -> list[str]:
    """Names of the base tables of ``schema``, from the database's information schema."""
    q = (
        "SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"
    )
    rows = spark.read.format("jdbc").option("url", url).option("query", q).options(**(properties or {})).load()
    return sorted(r[0] for r in rows.collect())


def register_file_tables(spark: SparkSession, database: str, tables: dict[str, str], fmt: str = "parquet") -> None:
    """Create catalog database ``database`` with one external table per ``name: path``.

    The files are not copied; each table reads its path.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING {fmt} LOCATION '{path}'")


def catalog_table_names(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of a catalog database."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
