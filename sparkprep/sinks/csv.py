"""CSV reading and writing in one dialect that survives a round trip.

Spark's CSV defaults lose data: they trim spaces on write, write ``\\"``
instead of doubling quotes, and need ``multiLine`` to read a quoted line
break.  This dialect doubles quotes (RFC 4180), keeps surrounding spaces,
writes wall-clock timestamps as ``yyyy-MM-dd HH:mm:ss`` (plus any fraction of a
second), and reads quoted line breaks and empty text back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType, TimestampType

# Wall-clock timestamps as yyyy-MM-dd HH:mm:ss, with the fraction of a second when there is one.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# A file with quoted line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000
# Text that no table holds: only a field without quotes then reads as NULL.
NO_NULL_TEXT = "\x00"


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", one_file: bool = False) -> None:
    """Write ``df`` as gzip-compressed CSV files of bounded size, each with a header line.

    CSV repeats a book's details in every row, so plain text would take many times the space.

    ``one_file=True`` is for lists that do not grow with the data, such as one row
    per day: a single task writes them, as plain text.
    """
    columns = [
        F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, (TimestampNTZType, TimestampType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    out = df.select(columns)
    if one_file:
        out = out.repartition(1)
    writer = out.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("compression", "none" if one_file else "gzip").option("zlib.compress.level", "BEST_SPEED").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    failfast: bool = False,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read CSV files with a header in the round-trip dialect.

    With ``schema`` nothing is inferred and the header must name the declared
    columns in order.  ``failfast=True`` makes any line with the wrong number
    of fields or an unconvertible value fail the read.  ``empty_as_null=True``
    reads quoted empty text as NULL too.  Without ``schema`` the
    types are detected (see ``detect_schema``).
    """
    if schema is None:
        schema = detect_schema(spark, path)
    reader = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(schema)
    if not empty_as_null:
        reader = reader.option("nullValue", NO_NULL_TEXT)
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def detect_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> StructType:
    """Detect column types from CSV text.

    Whole numbers become ``bigint``, decimals ``double``, ``yyyy-MM-dd
    HH:mm:ss`` text a wall-clock ``timestamp_ntz``, everything else ``string``.
    Pass ``sampling_ratio < 1`` to detect from a sample of a large input.
    """
    inferred = (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
        .schema
    )
    fields = []
    for f in inferred.fields:
        kind = f.dataType
        if isinstance(kind, IntegerType):
            kind = LongType()
        elif isinstance(kind, TimestampType):
            kind = TimestampNTZType()
        fields.append(StructField(f.name, kind, True))
    return StructType(fields)
