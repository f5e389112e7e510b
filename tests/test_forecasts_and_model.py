"""The usable production model and the district forecasts: accuracy, and that no answer leaks into its own prediction."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel

from panenlake.operators import yield_model
from panenlake.plans import production
from panenlake.sources import tables


def test_production_model_is_accurate_and_survives_reloading(spark, sf01, tmp_path):
    reports = tables.reports(spark, sf01)
    metrics = production.production_model_job(spark, reports, str(tmp_path))
    assert metrics["without_slips"]["r2"] > 0.85 and metrics["all"]["rmse"] > metrics["without_slips"]["rmse"]
    scored = spark.read.parquet(f"{tmp_path}/predictions")
    usual = scored.where("not salah_satuan")
    assert usual.where("abs(prediction - produksi_ton) < 0.2 * produksi_ton").count() >= 0.75 * usual.count()
    assert scored.where("prediction is null or isnan(prediction)").count() == 0 and scored.count() == scored.select("report_id").distinct().count()

    again = yield_model.predict_tonnes(PipelineModel.load(f"{tmp_path}/model"), spark.read.parquet(f"{tmp_path}/rows").join(scored.select("report_id"), "report_id"))
    assert again.select("report_id", "prediction").exceptAll(scored.select("report_id", "prediction")).count() == 0


def test_drivers_tell_the_telling_feature_from_chance(spark):
    # Made-up reports whose yield depends on the commodity alone.
    rows = spark.range(4000).selectExpr("id AS report_id", "cast(1 + id % 50 AS double) AS luas_panen_ha", "rand(1) AS acak", "if(id % 3 = 0, 'Padi', 'Sagu') AS komoditas_kanonik")
    rows = rows.selectExpr("*", "if(komoditas_kanonik = 'Padi', 5.0D, 20.0D) AS produktivitas").selectExpr("*", "produktivitas * luas_panen_ha AS produksi_ton")
    model = yield_model.fit_yield_forest(rows, ["luas_panen_ha", "acak"], trees=20)
    table = {r.fitur: r for r in yield_model.swapped_errors(model, rows, ["luas_panen_ha", "acak", "komoditas_kanonik"]).collect()}
    assert table["acak"].peringkat == 3 and abs(table["acak"].kenaikan_persen) < table["komoditas_kanonik"].kenaikan_persen / 10
