"""Streaming jobs run over the harvest report table as their source folder.

Each job processes all reports that have arrived (``availableNow``) and
returns its result table. Output and checkpoints live under the lake's
shared folder, one for each source, so a job that runs again, in this
application or a later one, resumes from its checkpoint. Once a file that it
has read is replaced in place, it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panenlake.functions.text import canonical_sql
from panenlake.plans import inputs, regional
from panenlake.session import lasting_workspace
from panenlake.sources.tables import HARVEST_FORECASTS, HARVEST_REPORTS, reports, table_path
from panenlake.streaming import forecasts
from panenlake.streaming import reports as streams


def _files(data_dir: str, table: str) -> str:
    """A path pattern for a table's files, whether it is one file or a folder of them.

    A stream takes a single file only by a pattern; the bracket fits the last letter of the table's own name.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def _paths(spark: SparkSession, name: str, data_dir: str, table: str = HARVEST_REPORTS) -> streams.StreamPaths:
    root = streams.progress_folder(spark, lasting_workspace(spark, f"stream/{name}", data_dir), _files(data_dir, table))
    return streams.StreamPaths(f"{root}/output", f"{root}/progress")


def stream_reports_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.reports_to_silver(spark, _files(data_dir, HARVEST_REPORTS), _paths(spark, "silver_harvest", data_dir))


def stream_late_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.late_report_alerts(spark, _files(data_dir, HARVEST_REPORTS), _paths(spark, "late_alerts", data_dir))


def weekly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.weekly_counts(
        spark, _files(data_dir, HARVEST_REPORTS), _paths(spark, "weekly_rows", data_dir), _paths(spark, "weekly_reports", data_dir)
    )


def stream_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.monthly_production(spark, _files(data_dir, HARVEST_REPORTS), _paths(spark, "monthly_production", data_dir))


def upsert_plot_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plot table after all files that have arrived, merged in one batch however many they are."""
    paths = _paths(spark, "plot_harvest", data_dir)
    return streams.upsert_plots(spark, _files(data_dir, HARVEST_REPORTS), paths.output, paths.checkpoint, files_per_trigger=None)


def forecast_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each forecast far from what its plot usually produces."""
    paths = _paths(spark, "forecast_alerts", data_dir, HARVEST_FORECASTS)
    return forecasts.forecast_alerts(spark, _files(data_dir, HARVEST_FORECASTS), reports(spark, data_dir), paths)


# Reference SQL (DuckDB, tables as views under their own names).

STREAM_REPORTS_TO_SILVER_SQL = inputs.SILVER_ONE_PER_REPORT_SQL
STREAM_LATE_REPORT_ALERTS_SQL = regional.LATE_REPORTS_SQL
UPSERT_PLOT_HARVEST_SQL = regional.CURRENT_PLOT_HARVEST_SQL

WEEKLY_REPORT_COUNTS_SQL = """
SELECT date_trunc('week', reported_at AT TIME ZONE 'UTC') AS minggu, sumber, count(*) AS jumlah_baris,
       count(DISTINCT report_id) AS jumlah_laporan
FROM harvest_reports GROUP BY ALL
"""

STREAM_MONTHLY_PRODUCTION_SQL = f"""
SELECT {canonical_sql('provinsi')} AS provinsi_kanonik,
       CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') AS DATE) AS bulan,
       count(*) AS n, sum(produksi_ton) AS total_produksi
FROM ({inputs.SILVER_ONE_PER_REPORT_SQL}) WHERE {inputs.finite_sql('produksi_ton')} GROUP BY ALL
"""

FORECAST_ANOMALY_ALERTS_SQL = f"""
WITH o AS (SELECT * FROM harvest_reports WHERE tahun IS NOT NULL QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
u AS (SELECT f.forecast_id, f.report_id, r.plot_id, r.tahun, f.metode, f.estimate_ton, median(p.produksi_ton) AS produksi_biasa
      FROM harvest_forecasts f JOIN o r USING (report_id)
      JOIN o p ON p.plot_id = r.plot_id AND p.tahun < r.tahun AND p.reported_at < f.issued_at AND {inputs.finite_sql('p.produksi_ton')} AND p.produksi_ton > 0
      WHERE f.estimate_ton IS NOT NULL AND NOT isnan(f.estimate_ton) GROUP BY ALL)
SELECT *, CASE WHEN estimate_ton < produksi_biasa / 2 THEN 'rendah' ELSE 'tinggi' END AS arah, estimate_ton / produksi_biasa AS rasio
FROM u WHERE estimate_ton < produksi_biasa / 2 OR estimate_ton > produksi_biasa * 2
"""
