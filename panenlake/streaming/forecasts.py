"""Alerts on newly issued forecasts that are far from what their plot usually produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite
from panenlake.operators.cleaning import one_per_report
from panenlake.sources.tables import FORECAST_SCHEMA
from panenlake.streaming.reports import StreamPaths, run_until_caught_up

#: A forecast below the first or above the second multiple of the usual production is reported.
LOW, HIGH = 0.5, 2.0


def anomalous_forecasts(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """An alert for each forecast below half or above twice its plot's median production.

    The median is over the plot's reports of earlier harvest years that had
    arrived when the forecast was issued. Where there are none, or the forecast
    or its harvest year is missing, nothing is usual and no alert is raised.
    """
    once = one_per_report(reports).where("tahun is not null")
    judged = forecasts.where(~F.isnan("estimate_ton")).join(once.select("report_id", "plot_id", "tahun"), "report_id")
    past = once.where(is_finite("produksi_ton") & (F.col("produksi_ton") > 0)).select(
        F.col("plot_id").alias("_plot"), F.col("tahun").alias("_year"), F.col("reported_at").alias("_at"), F.col("produksi_ton").alias("_made"))
    earlier = (F.col("plot_id") == F.col("_plot")) & (F.col("_year") < F.col("tahun")) & (F.col("_at") < F.col("issued_at"))
    columns = ["forecast_id", "report_id", "plot_id", "tahun", "metode", "estimate_ton"]
    usual = judged.join(past, earlier).groupBy(*columns).agg(F.median("_made").alias("produksi_biasa"))
    ratio = F.col("estimate_ton") / F.col("produksi_biasa")
    way = F.when(F.col("estimate_ton") < F.col("produksi_biasa") * LOW, "rendah").when(F.col("estimate_ton") > F.col("produksi_biasa") * HIGH, "tinggi")
    return usual.withColumn("arah", way).where("arah is not null").withColumn("rasio", ratio)


def forecast_alerts(spark: SparkSession, source_dir: str, reports: DataFrame, paths: StreamPaths, pattern: str | None = None) -> DataFrame:
    """Judge all forecasts that have arrived since the last run; returns every alert so far.

    Alerts are stored by batch. A batch that is repeated after a stop replaces
    its own alerts, so none is lost or raised twice.
    """
    reader = spark.readStream.schema(FORECAST_SCHEMA)
    stream = (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(source_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        anomalous_forecasts(batch, reports).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    run_until_caught_up(stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(store).trigger(availableNow=True).start())
    return spark.read.parquet(paths.output).drop("batch_id")
