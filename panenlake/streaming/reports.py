"""Structured Streaming jobs over arriving harvest reports.

Reports arrive as Parquet files in a landing folder. Every job keeps its
progress in a checkpoint folder, so a stopped job restarted on the same
checkpoint neither loses nor repeats input:

* Silver rows, alerts and report ids are stored by batch, each report once;
  a replayed batch replaces its own rows;
* running totals are stateful aggregations in complete mode; each batch
  overwrites the result table with the full totals, so replaying a batch
  after a failure writes the same table again;
* the plot table is merged by key through ``foreachBatch``: each batch is
  reduced to one row per key and stored under its batch id, and the
  current table keeps the latest row per key over the last compacted
  snapshot and the batches after it. A replayed batch overwrites its own
  folder, so it changes nothing.

Resent copies repeat the original report's ``reported_at``, so the original, if
it was stored, lies in the same month. A new report is therefore looked up in
the months of its batch only. No watermark is involved: reports may arrive in
any order and any time late, and one wrong timestamp costs nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panenlake.functions.expressions import is_finite, utc_month_start, utc_week_start
from panenlake.functions.text import canonical_text
from panenlake.operators import cleaning
from panenlake.operators.reports import LATE_COLUMNS, latest_per_key, with_lateness
from panenlake.sources.tables import REPORT_SCHEMA

MONTH = "bulan_masuk"


def report_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A stream of reports from the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source_dir)


def late_alerts(rows: DataFrame) -> DataFrame:
    """An alert for each report that arrived on or after 1 January two years after its harvest year."""
    return with_lateness(rows.filter(F.col("tahun").isNotNull())).filter("is_late").select(*LATE_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str


def progress_folder(spark: SparkSession, root: str, source_dir: str, pattern: str | None = None) -> str:
    """The numbered folder below ``root`` whose ``progress`` fits the files in ``source_dir``, or a new one.

    Spark reads each path once, so it would skip a file that was replaced in
    place. Its log of files read tells when each was last changed; where that
    no longer holds, the job starts again in the next folder. Files that were
    added or taken away leave the progress as it is.
    """
    def path(column: str):  # Spark writes both file:/ and file:///
        return F.regexp_replace(column, "^file:/+", "file:/").alias("file")

    try:
        log = spark.read.text(f"{root}/*/progress/sources/*/*")
    except AnalysisException:
        return f"{root}/0"
    read = log.select(
        F.regexp_extract("_metadata.file_path", "/([0-9]+)/progress/sources/", 1).cast("int").alias("number"),
        F.get_json_object("value", "$.path").alias("read"), F.get_json_object("value", "$.timestamp").cast("long").alias("read_as_of")
    ).withColumn("file", path("read"))
    reader = spark.read.format("binaryFile")
    files = (reader.option("pathGlobFilter", pattern) if pattern else reader).load(source_dir).select(
        path("_metadata.file_path"), F.unix_millis("_metadata.file_modification_time").alias("changed"))
    replaced = F.coalesce(F.bool_or(F.col("changed") != F.col("read_as_of")), F.lit(False)).alias("replaced")
    found = read.join(files, "file", "left").groupBy("number").agg(replaced).collect()
    fitting = [row.number for row in found if not row.replaced]
    return f"{root}/{max(fitting) if fitting else max((row.number for row in found), default=-1) + 1}"


def store_new(stream: DataFrame, paths: StreamPaths, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store what ``choose`` makes of arriving reports, each report_id once; returns all rows stored so far.

    ``choose`` works row by row and keeps ``report_id`` and ``reported_at``.
    """
    spark = stream.sparkSession
    columns = choose(spark.createDataFrame([], REPORT_SCHEMA)).schema
    schema = T.StructType([*columns.fields, T.StructField("batch_id", T.LongType()), T.StructField(MONTH, T.StringType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = choose(batch).dropDuplicates(["report_id"]).withColumn(MONTH, utc_month_start("reported_at").cast("string"))
        if _exists(spark, paths.output):
            months = [r[0] for r in rows.select(MONTH).distinct().collect()]
            stored = spark.read.schema(schema).parquet(paths.output)
            seen = stored.filter(F.col(MONTH).isin(months) & (F.col("batch_id") != batch_id))
            rows = rows.join(seen.select("report_id"), "report_id", "left_anti")
        # One month's rows come together first, or each task would write a file for every month.
        rows.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(f"{paths.output}/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(store).trigger(availableNow=True).start()
    run_until_caught_up(query)
    return spark.read.schema(schema).parquet(paths.output).select(*columns.names)


def complete_to_table(df: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Keep a running aggregate; each batch overwrites ``paths.output`` with the full result."""

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.output)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint).foreachBatch(write_totals)
    return (writer.trigger(availableNow=True) if once else writer).start()


def reports_to_silver(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str | None = None) -> DataFrame:
    """Stream reports into the Silver table; returns the table as written so far."""
    return store_new(report_stream(spark, source_dir, pattern), paths, cleaning.refine_long)


def late_report_alerts(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str | None = None) -> DataFrame:
    """One alert per late report, however late it arrives."""
    return store_new(report_stream(spark, source_dir, pattern), paths, late_alerts)


def weekly_counts(spark: SparkSession, source_dir: str, rows_paths: StreamPaths, reports_paths: StreamPaths,
                  pattern: str | None = None) -> DataFrame:
    """Rows and distinct reports per (week starting Monday 00:00 UTC, channel).

    Every row adds to a running count; reports are counted from their stored
    ids. A late row counts in its own week, however late it arrives.
    """
    week = utc_week_start("reported_at").alias("minggu")
    rows = report_stream(spark, source_dir, pattern).groupBy(week, "sumber").agg(F.count(F.lit(1)).alias("jumlah_baris"))
    run_until_caught_up(complete_to_table(rows, rows_paths))
    ids = store_new(report_stream(spark, source_dir, pattern), reports_paths, lambda r: r.select("report_id", "reported_at", "sumber"))
    distinct = ids.groupBy(week, "sumber").agg(F.count(F.lit(1)).alias("jumlah_laporan"))
    return spark.read.parquet(rows_paths.output).join(distinct, ["minggu", "sumber"], "left").select(
        "minggu", "sumber", "jumlah_baris", F.coalesce("jumlah_laporan", F.lit(0).cast("bigint")).alias("jumlah_laporan")
    )


def monthly_production(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str | None = None) -> DataFrame:
    """Rows and production per (canonical province, month of reporting) over the streamed Silver rows."""
    rows = reports_to_silver(spark, source_dir, paths, pattern).filter(is_finite("produksi_ton"))
    return rows.groupBy(canonical_text("provinsi").alias("provinsi_kanonik"), utc_month_start("reported_at").alias("bulan")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("produksi_ton").alias("total_produksi")
    )


PLOT_KEYS = ("plot_id", "tahun")
PLOT_ORDER = ("reported_at", "report_id")
PLOT_VALUES = ("komoditas", "luas_panen_ha", "produksi_ton")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _latest_base(spark: SparkSession, table_dir: str):
    """The newest compacted snapshot and the last batch id it covers, or (None, -1)."""
    if not _exists(spark, f"{table_dir}/base"):
        return None, -1
    base = spark.read.parquet(f"{table_dir}/base")
    covered = base.agg(F.max("covered")).first()[0]
    return base.filter(F.col("covered") == covered).drop("covered"), covered


def current_plot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged plot table: the latest row per (plot, year) over the snapshot and later batches."""
    base, covered = _latest_base(spark, table_dir)
    log = spark.read.parquet(f"{table_dir}/batches").filter(F.col("batch_id") > covered).drop("batch_id")
    rows = log if base is None else base.unionByName(log)
    return latest_per_key(rows, PLOT_KEYS, PLOT_ORDER, PLOT_VALUES).select(*PLOT_KEYS, "report_id", *PLOT_VALUES, "reported_at")


def compact_plot_table(spark: SparkSession, table_dir: str) -> None:
    """Write the current table as a new snapshot covering every stored batch.

    Each snapshot goes to its own folder, so readers of the previous one are
    never disturbed; later reads skip the batches it covers.
    """
    last = spark.read.parquet(f"{table_dir}/batches").agg(F.max("batch_id")).first()[0]
    _, covered = _latest_base(spark, table_dir)
    if last is None or last <= covered:
        return
    snapshot = current_plot_table(spark, table_dir)
    snapshot.write.mode("overwrite").parquet(f"{table_dir}/base/covered={last}")


def upsert_plots(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, pattern: str | None = None,
                 files_per_trigger: int | None = 1, compact: bool = True) -> DataFrame:
    """Merge arriving reports into the plot table keyed by (plot, year); a newer report replaces an older one."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("tahun").isNotNull())
        reduced = latest_per_key(rows, PLOT_KEYS, PLOT_ORDER, PLOT_VALUES)
        reduced.write.mode("overwrite").parquet(f"{table_dir}/batches/batch_id={batch_id}")

    stream = report_stream(spark, source_dir, pattern, files_per_trigger)
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch).trigger(availableNow=True).start()
    run_until_caught_up(query)
    if compact:
        compact_plot_table(spark, table_dir)
    return current_plot_table(spark, table_dir)
