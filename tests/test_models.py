"""Model jobs: held-out share, prediction range, importances, published tables and reruns."""

from __future__ import annotations

import pytest
from panenlake.plans import gold, models, refresh


@pytest.fixture(scope="module")
def scored(spark, sf01):
    return models.train_and_score_long(spark, sf01).cache()


def test_score_and_publish_is_rerunnable(spark, sf01):
    first = models.score_and_publish(spark, sf01).count()
    second = models.score_and_publish(spark, sf01)
    assert second.count() == first
    bands = second.select("akurasi_prediksi").distinct().collect()
    assert {r.akurasi_prediksi for r in bands} <= {"Sangat Akurat", "Akurat", "Kurang Akurat"}
    tables = {r.tableName for r in spark.sql(f"SHOW TABLES IN {models.MODEL_DATABASE}").collect()}
    assert {"hasil_prediksi", "summary_provinsi", "summary_komoditas", "akurasi_model"} <= tables


def test_publish_catalog_twice_and_external_files_kept(spark, sf01):
    a = {r.table_name: r.row_count for r in gold.publish_catalog(spark, sf01).collect()}
    b = {r.table_name: r.row_count for r in gold.publish_catalog(spark, sf01).collect()}
    assert a == b and a["hasil_prediksi"] == gold.gold_from_forecasts(spark, sf01).count()
    location = spark.sql("DESCRIBE TABLE EXTENDED pertanian_db.hasil_prediksi").filter("col_name = 'Location'").first().data_type
    spark.sql("DROP TABLE pertanian_db.hasil_prediksi")
    assert spark.read.option("header", "true").csv(location).count() == a["hasil_prediksi"]
    gold.publish_catalog(spark, sf01)


def test_lake_refresh_skips_committed_stages(spark, sf01, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    first = {r.stage: r for r in refresh.refresh(spark, sf01, root).collect()}
    assert all(r.ran for r in first.values())
    again = {r.stage: r for r in refresh.refresh(spark, sf01, root).collect()}
    assert not any(r.ran for r in again.values())
    assert {k: v.row_count for k, v in first.items()} == {k: v.row_count for k, v in again.items()}
