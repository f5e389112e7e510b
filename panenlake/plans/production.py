"""The production model that is accurate enough to use, and the factors that drive production."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.operators import ml, yield_model
from panenlake.operators.cleaning import one_per_report, silver_one_per_report, with_canonical_names
from panenlake.operators.estimates import share_within, with_estimates
from panenlake.operators.gold import model_metrics
from panenlake.operators.yield_model import COMMODITY, SLIP
from panenlake.session import workspace
from panenlake.sources import files, tables

COLUMNS = ("report_id", COMMODITY, "tahun", "luas_panen_ha", "produksi_ton", SLIP, "prediction")


def model_input(spark: SparkSession, reports: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Training and test reports with finite measures and their unit slips marked, stored once at ``dest``.

    What counts as a slip is learned from the training reports only.
    """
    rows = ml.finite_rows(silver_one_per_report(reports), (*ml.FEATURES, ml.TARGET, "produktivitas"))
    rows = with_canonical_names(rows, ["komoditas"]).select("report_id", "tahun", *ml.FEATURES, ml.TARGET, "produktivitas", COMMODITY)
    files.write_parquet(rows, dest)
    rows = spark.read.parquet(dest)
    train, _ = ml.train_test_split(rows, "report_id")
    return ml.train_test_split(yield_model.with_unit_slips(rows, train), "report_id")


def production_model_job(spark: SparkSession, reports: DataFrame, root: str) -> dict:
    """Train, save the model below ``root``, load it again and write its predictions for the test reports.

    Returns the RMSE, MAE and R-squared over all test reports and over those
    without a unit slip; they are written beside the predictions.
    """
    train, test = model_input(spark, reports, f"{root}/rows")
    yield_model.fit_yield_forest(train.where(f"not {SLIP}"), ml.FEATURES).write().overwrite().save(f"{root}/model")
    scored = yield_model.predict_tonnes(PipelineModel.load(f"{root}/model"), test)
    files.write_parquet(scored.select(*COLUMNS), f"{root}/predictions")
    scored = spark.read.parquet(f"{root}/predictions")
    found = {"all": scored, "without_slips": scored.where(f"not {SLIP}")}
    metrics = {name: model_metrics(rows).first().asDict() for name, rows in found.items()}
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.mode("overwrite").text(f"{root}/metrics")
    return metrics


def production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted production of every test report, in tonnes."""
    root = workspace(spark, "gold/production_model")
    production_model_job(spark, tables.reports(spark, data_dir), root)
    return spark.read.parquet(f"{root}/predictions")


def estimate_missing_job(spark: SparkSession, reports: DataFrame, root: str) -> dict:
    """Write estimates below ``root`` for reports without production, and for test reports to show how good they are.

    Returns how many test reports have an estimate and the percentage in its range; both are written beside the estimates.
    """
    train, test = model_input(spark, reports, f"{root}/rows")
    columns = ["report_id", COMMODITY, "luas_panen_ha", "uji", "produksi_ton"]
    missing = one_per_report(reports.where("produksi_ton is null or isnan(produksi_ton)").select("report_id", "komoditas", "luas_panen_ha", "produksi_ton"))
    missing = with_canonical_names(missing, ["komoditas"]).withColumn("uji", F.lit(False)).select(columns)
    rows = missing.unionByName(test.where(f"not {SLIP}").withColumn("uji", F.lit(True)).select(columns))
    estimated = with_estimates(rows, train.where(f"not {SLIP}")).select(*columns, "estimasi_ton", "batas_bawah", "batas_atas")
    files.write_parquet(estimated, f"{root}/estimates")
    found = share_within(spark.read.schema(estimated.schema).parquet(f"{root}/estimates").where("uji")).first().asDict()
    spark.createDataFrame([(json.dumps(found),)], "value string").write.mode("overwrite").text(f"{root}/metrics")
    return found


def estimate_missing_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated production, with an 80 % range, of every report that arrived without it, and of test reports."""
    root = workspace(spark, "gold/missing_production")
    estimate_missing_job(spark, tables.reports(spark, data_dir), root)
    return spark.read.parquet(f"{root}/estimates")


def production_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse production is predicted once one factor is mixed up; a random number shows what chance does."""
    train, test = model_input(spark, tables.reports(spark, data_dir), workspace(spark, "gold/production_drivers_rows"))
    chance = F.pmod(F.xxhash64("report_id", F.lit("chance")), F.lit(1 << 20)) / (1 << 20)
    train, test = (rows.where(f"not {SLIP}").withColumn("acak", chance) for rows in (train, test))
    model = yield_model.fit_yield_forest(train, [*ml.FEATURES, "acak"])
    return yield_model.swapped_errors(model, test, [*ml.FEATURES, COMMODITY, "acak"])
