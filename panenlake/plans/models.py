"""Model jobs: keyed splits, the production forests, scoring and publishing.

Both forests predict ``produksi_ton`` from area and the three weather
measures. The split is keyed on report_id, so copies of a report never sit
on both sides and a rerun puts every report on the same side again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.operators import ml
from panenlake.operators.gold import GOLD_COLUMNS, model_metrics, with_error_columns
from panenlake.plans import inputs
from panenlake.plans.gold import publish_gold
from panenlake.session import workspace
from panenlake.sources import files

# Settings of the two forests: a lighter one for routine scoring, and the
# publishing one that feeds the Gold tables.
ROUTINE_TREES, ROUTINE_DEPTH = 30, 7
PUBLISH_TREES, PUBLISH_DEPTH = 20, 10
DOWNSAMPLE_THRESHOLD = 1_000_000
SCORE_COLUMNS = ("provinsi", "tahun", "komoditas", "produksi_ton", "prediction")
MODEL_DATABASE = "pertanian_model_db"


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose four features and target are all finite."""
    return ml.finite_rows(inputs.silver(spark, data_dir), (*ml.FEATURES, ml.TARGET))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every distinct report_id of Silver, by a hash of the id."""
    ids = inputs.silver(spark, data_dir).select("report_id").distinct()
    return ml.keyed_split(ids, "report_id")


def downsample_training(spark: SparkSession, data_dir: str, threshold: int = DOWNSAMPLE_THRESHOLD) -> DataFrame:
    """The training report_ids, halved by a second hash when there are more than ``threshold``."""
    train = keyed_train_test_split(spark, data_dir).filter(F.col("split") == "train").select("report_id")
    return ml.downsample_if_large(train, threshold, key="report_id")


@dataclass
class ScoreResult:
    path: str
    metrics: dict


def _write_metrics(spark: SparkSession, scored: DataFrame, path: str) -> dict:
    row = model_metrics(scored).first()
    metrics = row.asDict() if row else {}
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.mode("overwrite").text(path)
    return metrics


def train_and_score(spark: SparkSession, rows: DataFrame, dest: str, fmt: str = "parquet",
                    threshold: int = DOWNSAMPLE_THRESHOLD) -> ScoreResult:
    """Fit the routine forest on the training side (halved above ``threshold`` rows) and write held-out predictions.

    The held-out RMSE, MAE and R-squared are written beside the predictions.
    """
    train, test = ml.train_test_split(rows, "report_id")
    train = ml.downsample_if_large(train, threshold, key="report_id")
    model = ml.fit_forest(train, ml.FEATURES, ml.TARGET, ROUTINE_TREES, ROUTINE_DEPTH)
    scored = ml.predict(model, test).select(*SCORE_COLUMNS)
    if fmt == "csv":
        files.write_csv(scored, dest)
        back = files.read_csv(spark, dest, scored.schema)
    else:
        files.write_parquet(scored, dest)
        back = spark.read.parquet(dest)
    metrics = _write_metrics(spark, back, dest + "_metrics")
    return ScoreResult(dest, metrics)


def train_and_score_long(spark: SparkSession, data_dir: str) -> DataFrame:
    result = train_and_score(spark, model_rows(spark, data_dir), workspace(spark, "gold/harvest_predictions"))
    return spark.read.parquet(result.path)


def fit_publish_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the publishing forest on the training side; return it with the held-out rows."""
    rows = model_rows(spark, data_dir)
    train, test = ml.train_test_split(rows, "report_id")
    model = ml.fit_forest(train, ml.FEATURES, ml.TARGET, PUBLISH_TREES, PUBLISH_DEPTH)
    return model, test


def score_and_publish(spark: SparkSession, data_dir: str, database: str = MODEL_DATABASE) -> DataFrame:
    """Fit, score held-out rows, add error columns, publish Gold as one CSV file, metrics and summaries."""
    model, test = fit_publish_model(spark, data_dir)
    scored = with_error_columns(ml.predict(model, test)).select(*GOLD_COLUMNS)
    gold_path = workspace(spark, "gold/model_predictions")
    # Scored once; the CSV file, the summaries and the metrics all read these rows.
    files.write_parquet(scored, gold_path + "_rows")
    scored = spark.read.parquet(gold_path + "_rows")
    names = publish_gold(spark, scored, database, gold_path, single_file=True)
    _write_metrics(spark, scored, gold_path + "_metrics")
    return spark.table(names["hasil_prediksi"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_publish_model(spark, data_dir)
    return ml.feature_importance(spark, model, ml.FEATURES)


# Reference SQL (DuckDB, tables as views under their own names).


def _bucket_sql(key: str, multiplier: int, seed: int = 42) -> str:
    """The keyed bucket of the split and the sample: h = (pmod(key, M) * multiplier + seed) mod M, then h * h mod M mod 100."""
    m = 2147483647
    h = f"((((({key} % {m}) + {m}) % {m}) * {multiplier} + {seed}) % {m})"
    return f"(({h} * {h}) % {m}) % 100"


KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT report_id, CASE WHEN {_bucket_sql('report_id', 48271)} < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT report_id FROM ({inputs.SILVER_SQL}))
"""

DOWNSAMPLE_TRAINING_SQL = f"""
WITH t AS (SELECT report_id FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train')
SELECT report_id FROM t
WHERE (SELECT count(*) FROM t) <= {DOWNSAMPLE_THRESHOLD} OR {_bucket_sql('report_id', 16807)} < 50
"""
