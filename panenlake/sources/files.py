"""CSV and Parquet sources and sinks for the lake layers.

CSV options are chosen so a table survives a write and a read unchanged:

* quotes inside a value are doubled (``escape='"'``), as RFC 4180 does;
* leading and trailing spaces are kept on write;
* a null is written as an empty unquoted field and an empty string as
  ``""``; on read only the unquoted empty field becomes null;
* timestamps keep microseconds and their offset;
* values may span lines (``multiLine``), so notes with line breaks survive.

Single-file sinks use ``repartition(1)``, which still runs the upstream
stages in parallel and only funnels the final write through one task. Rows
that are already stored go to that task as they lie, without a shuffle.
Multi-part sinks are the default, since one writer is a bottleneck at scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marker that stands for a null only on read: an unquoted empty field is
# parsed to it and then to null, while a quoted "" stays an empty string.
_READ_NULL = "\u0000null\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": _READ_NULL,
    "emptyValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder; with no schema, types are inferred (one extra pass)."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Rows of one CSV file. Values may span lines, so a file is always read by one task.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), file_rows: int = CSV_FILE_ROWS) -> None:
    """Overwrite ``path`` with headed CSV, in files of at most ``file_rows`` rows (0: one file per task)."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_csv_single(df: DataFrame, path: str, is_stored: bool = False) -> None:
    """Overwrite ``path`` with exactly one headed CSV part file. ``is_stored``: ``df`` only reads Parquet, which is smaller than shuffled rows."""
    write_csv(df.coalesce(1) if is_stored else df.repartition(1), path, file_rows=0)


def spans_lines(df: DataFrame) -> bool:
    """Whether any text of ``df`` holds a line break, so that lines of its CSV are not rows."""
    texts = [F.col(f"`{f.name}`").rlike("[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.where(reduce(or_, texts)).isEmpty()


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned into one folder per value."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_bronze(spark: SparkSession, source: str, dest: str) -> int:
    """Land raw headed CSV in the Bronze layer with every value kept as text, and confirm the row count.

    Nothing is typed or cleaned on the way in, so Bronze holds the values as
    they arrived. Raises when ``source`` is missing, before any work, and when
    Bronze doesn't hold as many rows as were read.
    """
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(source)
    read = Observation("landed")
    write_parquet(raw.observe(read, F.count(F.lit(1)).alias("n")), dest)
    landed = spark.read.schema(raw.schema).parquet(dest).count()
    if landed != read.get["n"]:
        raise RuntimeError(f"{read.get['n']} rows were read from {source}, but {dest} holds {landed}")
    return landed


def merge_csv_files(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Merge a CSV dataset's part files into one headed file whose header appears once."""
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(source)
    write_csv_single(df, dest)
    return read_csv(spark, dest, df.schema)


def parquet_to_csv(spark: SparkSession, source: str, dest: str, single_file: bool = False) -> DataFrame:
    """Convert a Parquet dataset to headed CSV and return the rows read back with the source schema."""
    df = spark.read.parquet(source)
    (write_csv_single if single_file else write_csv)(df, dest)
    return read_csv(spark, dest, df.schema)


def write_text_per_group(df: DataFrame, path: str, group: str, order: str, text: str = "line") -> None:
    """Write each group's lines, in ``order``, as one text file under ``<path>/<group>=<value>``.

    One file per group needs one writer per group; groups are spread over tasks
    by hash, and each task sorts only its own groups.
    """
    ordered = df.repartition(group).sortWithinPartitions(group, order)
    ordered.select(group, text).write.mode("overwrite").partitionBy(group).text(path)
