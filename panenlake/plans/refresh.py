"""The whole lake refresh: landing, Silver, Gold and summaries, in order, restartable.

Each stage writes one dataset. Spark's file commit writes ``_SUCCESS`` only
after every task has committed, so a stage whose marker exists is complete
and is skipped when the refresh is restarted after a stop; a stage that
was cut short has no marker and is run again, replacing its partial output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.operators.gold import gold_from_forecasts
from panenlake.plans.gold import publish_gold
from panenlake.plans.silver import refine_long_job, refine_wide_job
from panenlake.session import lasting_workspace
from panenlake.sources import files, landing, tables

REFRESH_DATABASE = "pertanian_lake_db"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write job committed."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


@dataclass
class Stage:
    name: str
    path: str
    run: Callable[[], None]


def lake_stages(spark: SparkSession, data_dir: str, root: str) -> list[Stage]:
    def lines():
        return tables.landing_lines(spark, data_dir)

    silver_path = f"{root}/silver/harvest"
    gold_path = f"{root}/gold/hasil_prediksi_parquet"

    def land():
        files.write_parquet(landing.land_long(lines()), f"{root}/bronze/harvest_landed")

    def land_wide():
        files.write_parquet(landing.land_wide(lines()), f"{root}/bronze/district_panel_landed")

    def quarantine():
        files.write_parquet(landing.quarantine(lines()), f"{root}/bronze/quarantine")

    def silver():
        refine_long_job(spark, tables.table_path(data_dir, tables.HARVEST_REPORTS), silver_path)

    def silver_wide():
        refine_wide_job(spark, tables.table_path(data_dir, tables.DISTRICT_PANEL), f"{root}/silver/district_panel")

    def gold():
        files.write_parquet(gold_from_forecasts(spark.read.parquet(silver_path), tables.forecasts(spark, data_dir)), gold_path)

    def summaries():
        names = publish_gold(spark, spark.read.parquet(gold_path), REFRESH_DATABASE, f"{root}/gold/hasil_prediksi")
        marker = spark.createDataFrame([(n,) for n in names.values()], "table_name string")
        files.write_parquet(marker, f"{root}/gold/published")

    return [
        Stage("landing_long", f"{root}/bronze/harvest_landed", land),
        Stage("landing_wide", f"{root}/bronze/district_panel_landed", land_wide),
        Stage("quarantine", f"{root}/bronze/quarantine", quarantine),
        Stage("silver_long", silver_path, silver),
        Stage("silver_wide", f"{root}/silver/district_panel", silver_wide),
        Stage("gold", gold_path, gold),
        Stage("summaries", f"{root}/gold/published", summaries),
    ]


def refresh(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run every stage not yet complete, in order; one row per stage with its output's row count."""
    stages = lake_stages(spark, data_dir, root)
    ran = {}
    for stage in stages:
        done = is_complete(spark, stage.path)
        if not done:
            stage.run()
        ran[stage.name] = not done
    parts = [
        spark.read.parquet(s.path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.name).alias("stage"), F.lit(s.path).alias("path"), "row_count", F.lit(ran[s.name]).alias("ran")
        )
        for s in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_version(spark: SparkSession, data_dir: str) -> str:
    """Names the state of the source tables: it changes with any file's name, size or time, and so starts a new refresh."""
    names = (tables.HARVEST_REPORTS, tables.HARVEST_FORECASTS, tables.DISTRICT_PANEL, tables.LANDING_LINES)
    parts = [spark.read.parquet(tables.table_path(data_dir, n)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for n in names]
    files = reduce(DataFrame.unionByName, parts)
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh(spark, data_dir, lasting_workspace(spark, "lake", input_version(spark, data_dir)))
