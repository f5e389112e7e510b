"""Bronze to Silver jobs and the Silver-level reports that read their output.

Write jobs record their cleaning counts with ``DataFrame.observe``, so the
counts come from the same single pass that writes the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panenlake.operators import cleaning, quality
from panenlake.operators.panel import refine_wide as refine_wide_rows
from panenlake.plans import inputs
from panenlake.session import workspace
from panenlake.sources import files, landing, tables


SILVER_SCHEMA = T.StructType([*tables.REPORT_SCHEMA.fields, T.StructField("produktivitas", T.DoubleType()), T.StructField("kategori_produktivitas", T.StringType())])


@dataclass
class RefineResult:
    """Where a refine job wrote its table and the rows it kept at each step."""

    path: str
    rows_in: int
    after_incomplete: int
    after_positive: int


def _observed_refine(bronze: DataFrame, refine, name: str):
    start, complete, positive = Observation(f"{name}_in"), Observation(f"{name}_complete"), Observation(f"{name}_positive")
    counted = bronze.observe(start, F.count(F.lit(1)).alias("n"))
    return start, complete, positive, refine(counted, complete, positive)


def _refine_reports(bronze: DataFrame, band: bool = True):
    def refine(df, complete, positive):
        kept = cleaning.drop_incomplete(df).observe(complete, F.count(F.lit(1)).alias("n"))
        rows = cleaning.keep_positive(cleaning.with_productivity(kept)).observe(positive, F.count(F.lit(1)).alias("n"))
        return cleaning.with_productivity_band(rows) if band else rows

    return _observed_refine(bronze, refine, "refine_long")


def refine_long_job(spark: SparkSession, source: str, dest: str, band: bool = True) -> RefineResult:
    """Bronze Parquet reports to the Silver long table at ``dest``, replacing any earlier one.

    Fails before any work when ``source`` is missing.
    """
    start, complete, positive, out = _refine_reports(tables.read_declared(spark, source, tables.REPORT_SCHEMA), band)
    files.write_parquet(out, dest)
    return RefineResult(dest, start.get["n"], complete.get["n"], positive.get["n"])


def csv_to_silver_job(spark: SparkSession, source: str, bronze: str, dest: str) -> RefineResult:
    """Headed CSV files of harvest reports to the Silver long table, itself headed CSV, replacing any earlier one.

    The files first land in ``bronze`` with every value as it arrived; Silver is
    made from that copy. Columns go by name, and each file is read by one task.
    Text that is no value of its column's type counts as missing.
    """
    files.ingest_bronze(spark, source, bronze)
    landed = spark.read.parquet(bronze)
    reports = landed.select(*[landing.typed(F.col(f.name), f.dataType.simpleString()).alias(f.name) for f in tables.REPORT_SCHEMA.fields])
    start, complete, positive, out = _refine_reports(reports)
    files.write_csv(out, dest)
    return RefineResult(dest, start.get["n"], complete.get["n"], positive.get["n"])


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """The Silver long table that ``csv_to_silver_job`` wrote."""
    return files.read_csv(spark, path, SILVER_SCHEMA)


def refine_wide_job(spark: SparkSession, source: str, dest: str, year: int = 2023) -> RefineResult:
    """Bronze district panel to the Silver wide table (Parquet) at ``dest``, replacing any earlier one."""
    return refine_panel_job(tables.read_declared(spark, source, tables.PANEL_SCHEMA), dest, year)


def refine_panel_job(bronze: DataFrame, dest: str, year: int = 2023, keep: Sequence[str] = ()) -> RefineResult:
    """District rows to the Silver wide table at ``dest``, with the columns ``keep`` in front."""

    def refine(df, complete, positive):
        kept = cleaning.drop_incomplete_subset(df, tables.PANEL_COLUMNS).observe(complete, F.count(F.lit(1)).alias("n"))
        return refine_wide_rows(kept, year, keep).observe(positive, F.count(F.lit(1)).alias("n"))

    start, complete, positive, out = _observed_refine(bronze, refine, "refine_wide")
    files.write_parquet(out, dest)
    return RefineResult(dest, start.get["n"], complete.get["n"], positive.get["n"])


def refine_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver long table written to the lake and read back."""
    result = refine_long_job(spark, tables.table_path(data_dir, tables.HARVEST_REPORTS), workspace(spark, "silver/harvest"))
    return spark.read.parquet(result.path)


def refine_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver wide district table written as Parquet and read back."""
    result = refine_wide_job(spark, tables.table_path(data_dir, tables.DISTRICT_PANEL), workspace(spark, "silver/district_panel"))
    return spark.read.parquet(result.path)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows through the Silver cleaning steps, from one aggregate over one scan."""
    return cleaning.cleaning_counts(tables.reports(spark, data_dir))


SILVER_ORDER = ("report_id",)


def preview_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five Silver rows with the smallest report_id; repeats each take a place."""
    return quality.preview(inputs.silver(spark, data_dir), 5, SILVER_ORDER)


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report rows over all columns, written as the deduplicated Bronze table and read back.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    dest = workspace(spark, "bronze/harvest_dedup")
    files.write_parquet(tables.reports(spark, data_dir).distinct(), dest)
    return spark.read.schema(tables.REPORT_SCHEMA).parquet(dest)


def parquet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harvest reports written as headed CSV, replacing earlier output, and read back with their schema."""
    source = tables.table_path(data_dir, tables.HARVEST_REPORTS)
    return files.parquet_to_csv(spark, source, workspace(spark, "export/harvest_reports_csv"))


def partitioned_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written with one folder per harvest year; row counts read back per folder.

    A filter on ``tahun`` against this table reads only the matching folders.
    """
    dest = workspace(spark, "silver/harvest_by_year")
    files.write_parquet(inputs.silver(spark, data_dir), dest, partition_by=("tahun",))
    back = spark.read.parquet(dest)
    return back.groupBy(F.col("tahun").cast("int").alias("tahun")).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB, tables as views under their own names).

REFINE_LONG_SQL = inputs.SILVER_SQL

_PANEL_DOUBLES = [c for c in tables.PANEL_COLUMNS if c.startswith(("luas", "produksi")) and not c.endswith(("2023", "2024"))]
REFINE_WIDE_SQL = (
    "SELECT * FROM (SELECT *, CAST(produksi_padi_2023 AS DOUBLE) / NULLIF(CAST(luas_panen_2023 AS DOUBLE), 0) "
    "AS produktivitas FROM district_panel WHERE "
    + " AND ".join([f"{c} IS NOT NULL" for c in tables.PANEL_COLUMNS] + [f"NOT isnan({c})" for c in _PANEL_DOUBLES])
    + ") WHERE produktivitas > 0"
)

CLEANING_FUNNEL_SQL = f"""
WITH c AS (SELECT count(*) AS rows_in,
                  count(*) FILTER (WHERE {inputs.COMPLETE_REPORT_SQL}) AS after_incomplete,
                  count(*) FILTER (WHERE {inputs.COMPLETE_REPORT_SQL} AND {inputs.YIELD_SQL} > 0) AS after_positive
           FROM harvest_reports)
SELECT rows_in, after_incomplete, after_positive, rows_in - after_incomplete AS dropped_incomplete,
       after_incomplete - after_positive AS dropped_positive FROM c
"""

PREVIEW_SILVER_SQL = f"SELECT * FROM ({inputs.SILVER_SQL}) ORDER BY report_id LIMIT 5"

DEDUPE_REPORTS_SQL = "SELECT DISTINCT * FROM harvest_reports"

PARQUET_TO_CSV_SQL = "SELECT * FROM harvest_reports"

PARTITIONED_SILVER_WRITE_SQL = f"SELECT tahun, count(*) AS n FROM ({inputs.SILVER_SQL}) GROUP BY tahun"
