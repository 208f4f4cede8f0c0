"""Warehouse tables: load, replace atomically, merge by key.

A table is a catalog entry pointing at a folder of Parquet files.  Replacing
or merging never rewrites the folder readers are using: the new contents are
written to a fresh folder and the table is then pointed at it with one
catalog change (``ALTER TABLE ... SET LOCATION``).  Readers see the old
contents or the new ones, never a partial write, and a job stopped half way
leaves only an unreferenced folder behind, so a rerun neither loses nor
repeats rows.  Earlier folders are kept for readers still using them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprep.operators.joins import DEFAULT_BROADCAST_ROWS
from sparkprep.session import run_database
from sparkprep.sinks.csv import read_csv

# Rows of a lookup table that one task of a join reads and sorts.
ROWS_PER_LOOKUP_BUCKET = 200_000


def _exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _added_columns(new: StructType, old: StructType) -> list[str]:
    """Definitions of the columns that only ``new`` has."""
    kinds = {f.name.lower(): f.dataType.simpleString() for f in new}
    changed = [f.name for f in old if kinds.get(f.name.lower()) != f.dataType.simpleString()]
    if changed:
        raise ValueError(f"columns removed or retyped: {', '.join(changed)}")
    known = {f.name.lower() for f in old}
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in new if f.name.lower() not in known]


def publish_table(df: DataFrame, table: str, root: str, *, check: Callable[[], None] | None = None) -> str:
    """Replace the contents of ``table`` with ``df`` atomically; create it if absent.

    ``df`` is written to a new folder under ``root`` (a shared folder), then
    the table is pointed at it.  Columns that ``df`` adds are added to the table;
    a removed or retyped column raises ``ValueError`` before anything is written.
    ``check`` runs after the write; if it raises, the table keeps its contents.
    Returns the new folder.
    """
    spark = df.sparkSession
    added = _added_columns(df.schema, spark.table(table).schema) if _exists(spark, table) else []
    folder = f"{root.rstrip('/')}/{table.replace('`', '').replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    if check is not None:
        check()
    if _exists(spark, table):
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    return folder


def saved(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` as Parquet and read from there.

    For rows that several outputs need: the joins behind them run, and shuffle, once.
    """
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def laid_out_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` saved as a table in buckets of ``key``, for a lookup side that many jobs join.

    A join on ``key`` then reads the buckets as they are and shuffles only its other side.
    """
    spark = df.sparkSession
    buckets = 1 + df.count() // ROWS_PER_LOOKUP_BUCKET
    table = f"`{run_database(spark, 'lookup')}`.`by_key`"
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, creating it (from ``df``'s schema) if absent.

    An append is one job: if any task fails, no row of it becomes visible.
    """
    df.write.mode("append").format("parquet").saveAsTable(table)


def load_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    schema: StructType | None = None,
    mode: str = "append",
    root: str | None = None,
) -> None:
    """Load CSV files with a header into ``table``.

    Without ``schema`` the column types are detected from the file.  With
    ``schema`` nothing is inferred and every line is validated: a line with
    the wrong number of fields or a value that does not convert fails the
    whole load, and the table is left as it was.  ``mode`` is ``append``
    (creating the table if absent) or ``overwrite``, an atomic replacement
    written under the shared folder ``root`` (see ``publish_table``).
    """
    df = read_csv(spark, path, schema, failfast=schema is not None, empty_as_null=True)
    if mode == "append":
        append_table(df, table)
    elif mode == "overwrite":
        if root is None:
            raise ValueError("overwrite needs the shared folder to write the new contents to")
        publish_table(df, table, root)
    else:
        raise ValueError(f"unsupported mode {mode!r}")


def merge_by_key(incoming: DataFrame, table: str, key: str, root: str, *, one_row_per_key: bool = False) -> str:
    """Upsert ``incoming`` into ``table`` by ``key`` in one atomic change.

    A target row whose key arrives takes the incoming values; new keys are
    inserted; incoming rows are reduced to one per key first, so a target row
    never matches twice.  ``one_row_per_key=True`` states that they are so already, which saves shuffling them.
    Columns that only the incoming rows have are added, those that only the table has
    become NULL in incoming rows.  The merged contents are written to a new folder and
    published (see ``publish_table``).  Running the same merge again changes
    nothing.

    Keys are compared first, without the other columns.  Whole rows of the table are shuffled only if both the keys that
    stay and those that arrive are too many to broadcast.
    """
    spark = incoming.sparkSession
    one_each = incoming if one_row_per_key else incoming.dropDuplicates([key])
    if _exists(spark, table):
        target, arriving = spark.table(table), incoming.select(key)
        staying = f"{root.rstrip('/')}/staying-keys-{uuid.uuid4().hex[:12]}"
        target.where(F.col(key).isNotNull()).select(key).join(arriving, key, "left_anti").write.parquet(staying)
        few = spark.read.parquet(staying)
        if few.count() <= DEFAULT_BROADCAST_ROWS:
            # A row without a key matches none, so it stays.
            kept = target.join(F.broadcast(few), key, "left_semi").unionByName(target.where(F.col(key).isNull()))
        else:
            kept = target.join(arriving, key, "left_anti")
        merged = kept.unionByName(one_each, allowMissingColumns=True)
    else:
        merged = one_each
    return publish_table(merged, table, root)
