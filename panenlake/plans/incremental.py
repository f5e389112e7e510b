"""Keep Silver current with the landing zone by redoing only new and changed files.

Silver, the set-aside records and the production totals have one folder for each
landed file. A run compares each file's lines with what its folder was made from
and replaces the folders of files that differ, all others stay untouched. Every
folder holds one row with the digest of its file's lines besides its own rows,
so a file that has no rows left still replaces its older version, and a run that
was cut short is made good by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite
from panenlake.operators import cleaning
from panenlake.sources import files, landing

NEW, CHANGED, SAME = "baru", "berubah", "tetap"
DIGEST = "_digest"
#: Written in this order; the digests in the last one tell what is done.
QUARANTINE, TOTALS, SILVER = "quarantine", "totals", "silver"


def file_digests(lines: DataFrame) -> DataFrame:
    """One row per landed file: a digest of its numbered lines, whatever order they are stored in."""
    halves = [F.sum(F.xxhash64(*seed, "line_number", "line").cast("decimal(38,0)")).cast("string") for seed in ([], [F.lit(1)])]
    return lines.groupBy("file_path").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *halves).alias(DIGEST))


def stored_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of one of the tables kept below ``root``."""
    rows = spark.read.parquet(f"{root}/{name}").where(F.col(DIGEST).isNull()).drop(DIGEST)
    return rows.select("file_path", *[c for c in rows.columns if c != "file_path"])


def _replace(rows: DataFrame, digests: DataFrame, path: str) -> None:
    """Replace the folders of the files in ``digests`` with their ``rows``."""
    table = rows.withColumn(DIGEST, F.lit(None).cast("string")).unionByName(digests, allowMissingColumns=True)
    writer = table.hint("rebalance", "file_path").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_path").parquet(path)


def refresh_landed(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Bring the tables below ``root`` up to date with the landed ``lines``.

    ``lines`` (file_path, line_number, line) are all long-layout files as they
    are now. Returns one row per file: file_path, status against the run before
    (``baru``, ``berubah`` or ``tetap``), Silver rows and their finite production.
    """
    now = file_digests(lines)
    try:
        before = spark.read.parquet(f"{root}/{SILVER}").where(F.col(DIGEST).isNotNull()).select("file_path", F.col(DIGEST).alias("_before"))
    except AnalysisException:  # the first run
        before = now.select("file_path", F.col(DIGEST).alias("_before")).limit(0)
    status = F.when(F.col("_before").isNull(), NEW).when(F.col("_before") != F.col(DIGEST), CHANGED).otherwise(SAME)
    found = now.join(before, "file_path", "left").select("file_path", DIGEST, status.alias("status"))
    files.write_parquet(found, f"{root}/files")  # what the writes below replace must be known before them
    found = spark.read.parquet(f"{root}/files")

    stale = found.where(F.col("status") != SAME).select("file_path", DIGEST)
    if not stale.isEmpty():
        redo = lines.join(stale.select("file_path"), "file_path", "left_semi")
        files.write_parquet(landing.land_long(redo), f"{root}/parsed")  # parsed once for both tables made from it
        silver = cleaning.refine_long(spark.read.parquet(f"{root}/parsed"))
        produced = F.coalesce(F.sum(F.when(is_finite("produksi_ton"), F.col("produksi_ton"))), F.lit(0.0))
        totals = silver.groupBy("file_path", "provinsi").agg(F.count(F.lit(1)).alias("n"), produced.alias("total_produksi"))
        for rows, name in ((landing.quarantine(redo), QUARANTINE), (totals, TOTALS), (silver, SILVER)):
            _replace(rows, stale, f"{root}/{name}")
        files.write_parquet(province_totals(spark, root), f"{root}/province_totals")

    per_file = stored_rows(spark, root, TOTALS).groupBy("file_path").agg(F.sum("n").alias("n"), F.sum("total_produksi").alias("total_produksi"))
    return found.join(per_file, "file_path", "left").select(
        "file_path", "status", F.coalesce("n", F.lit(0)).alias("jumlah_silver"), F.coalesce("total_produksi", F.lit(0.0)).alias("total_produksi"))


def province_totals(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows and production per province as stored, added up from the files' totals."""
    return stored_rows(spark, root, TOTALS).groupBy("provinsi").agg(F.sum("n").alias("n"), F.sum("total_produksi").alias("total_produksi"))
