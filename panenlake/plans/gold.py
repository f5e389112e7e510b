"""Gold jobs: Silver scored with issued forecasts, its metrics, summaries and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.functions.text import canonical_sql, canonical_text
from panenlake.operators import gold as ops
from panenlake.plans import catalog, inputs
from panenlake.session import workspace
from panenlake.sources import files, tables

SUMMARY_PROVINCE = "summary_provinsi"
SUMMARY_COMMODITY = "summary_komoditas"
ACCURACY_TABLE = "akurasi_model"


def gold_from_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.gold(spark, data_dir)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    catalog.create_database(spark, catalog.DATABASE, workspace(spark, f"warehouse/{catalog.DATABASE}.db"))
    return spark.table(catalog.create_table_as(df, catalog.DATABASE, name))


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-province Gold summary, stored as a catalog table and read back in order."""
    stored = _stored(spark, ops.province_summary(inputs.gold(spark, data_dir)), SUMMARY_PROVINCE)
    return stored.orderBy(F.col("avg_produksi_aktual").desc())


def commodity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, ops.commodity_summary(inputs.gold(spark, data_dir)), SUMMARY_COMMODITY)
    return stored.orderBy(F.col("avg_produksi_aktual").desc())


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled summary report over Gold, which is scored once for its three parts."""
    dest = workspace(spark, "gold/summary_report_rows")
    files.write_parquet(inputs.gold(spark, data_dir), dest)
    return ops.summary_report(spark.read.parquet(dest))


def accuracy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, ops.accuracy_distribution(inputs.gold(spark, data_dir)), ACCURACY_TABLE)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.model_metrics(inputs.gold(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.actual_vs_predicted(inputs.gold(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accuracy_trend(inputs.gold(spark, data_dir))


def accurate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accurate_share(inputs.gold(spark, data_dir))


def accuracy_band_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accuracy_band_by_province(inputs.gold(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forecast_pairs(inputs.silver_one_per_report(spark, data_dir), tables.forecasts(spark, data_dir))


def forecast_accuracy_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forecast_accuracy_by_method(_pairs(spark, data_dir))


def approx_median_error_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_median_error_by_method(_pairs(spark, data_dir))


def forecast_bias_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where issued forecasts run high or low: signed error per canonical province and method."""
    silver = inputs.silver_one_per_report(spark, data_dir).withColumn("provinsi_kanonik", canonical_text("provinsi"))
    pairs = ops.forecast_pairs(silver, tables.forecasts(spark, data_dir), keep=("provinsi_kanonik",))
    return ops.forecast_bias(pairs)


def forecast_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecast accuracy changes with the days between a forecast's issue and its report's arrival, per method."""
    pairs = ops.forecast_pairs(
        inputs.silver_one_per_report(spark, data_dir), tables.forecasts(spark, data_dir),
        keep=("reported_at",), forecast_keep=("issued_at",),
    )
    return ops.forecast_lead_time(pairs)


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which provinces and years lack issued forecasts: Silver reports with and without one."""
    return ops.forecast_coverage(inputs.canonical_silver(spark, data_dir), tables.forecasts(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forecast_revisions(tables.forecasts(spark, data_dir))


def publish_gold(spark: SparkSession, gold: DataFrame, database: str, gold_path: str, single_file: bool = False) -> dict[str, str]:
    """Publish Gold and its province, commodity and accuracy summaries into ``database``."""
    summaries = {
        SUMMARY_PROVINCE: ops.province_summary(gold),
        SUMMARY_COMMODITY: ops.commodity_summary(gold),
        ACCURACY_TABLE: ops.accuracy_distribution(gold),
    }
    location = workspace(spark, f"warehouse/{database}.db")
    return catalog.publish(spark, gold, summaries, gold_path, database, location, single_file)


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold from forecasts and its three summaries as tables of one database; row counts per table."""
    gold_path = workspace(spark, "gold/hasil_prediksi")
    # Joined once; the CSV files and the summaries read these rows.
    inputs.gold(spark, data_dir).write.mode("overwrite").parquet(gold_path + "_rows")
    names = publish_gold(spark, spark.read.parquet(gold_path + "_rows"), catalog.DATABASE, gold_path)
    return catalog.table_counts(spark, names)


# Reference SQL (DuckDB, tables as views under their own names).

_GOLD = f"({inputs.GOLD_SQL})"
_FINITE_GOLD = (
    f"(SELECT * FROM {_GOLD} WHERE {inputs.finite_sql('produksi_ton')} AND {inputs.finite_sql('prediction')})"
)
GOLD_FROM_FORECASTS_SQL = inputs.GOLD_SQL


def _summary_sql(by: str, distinct_of: str, distinct_name: str) -> str:
    return f"""
SELECT {by}, count(*) AS jumlah_record, count(DISTINCT {distinct_of}) AS {distinct_name},
       round(avg(produksi_ton), 2) AS avg_produksi_aktual, round(avg(prediction), 2) AS avg_produksi_prediksi,
       round(avg(persentase_error), 2) AS avg_error_persen, sum(luas_panen_ha) AS total_luas_panen
FROM {_GOLD} GROUP BY {by} ORDER BY avg_produksi_aktual DESC
"""


PROVINCE_SUMMARY_SQL = _summary_sql("provinsi", "komoditas", "jenis_komoditas")
COMMODITY_SUMMARY_SQL = _summary_sql("komoditas", "provinsi", "jumlah_provinsi")

ACCURACY_DISTRIBUTION_SQL = f"""
SELECT akurasi_prediksi, count(*) AS jumlah_prediksi,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS persentase
FROM {_GOLD} GROUP BY akurasi_prediksi
"""

SUMMARY_REPORT_SQL = f"""
SELECT 'Summary per Provinsi' AS kategori, provinsi AS nama, jumlah_record AS jumlah, jenis_komoditas AS jumlah_jenis,
       avg_produksi_aktual, avg_produksi_prediksi, avg_error_persen, total_luas_panen, NULL AS persentase FROM ({PROVINCE_SUMMARY_SQL})
UNION ALL
SELECT 'Summary per Komoditas', komoditas, jumlah_record, jumlah_provinsi,
       avg_produksi_aktual, avg_produksi_prediksi, avg_error_persen, total_luas_panen, NULL FROM ({COMMODITY_SUMMARY_SQL})
UNION ALL
SELECT 'Akurasi Model', akurasi_prediksi, jumlah_prediksi, NULL, NULL, NULL, NULL, NULL, persentase FROM ({ACCURACY_DISTRIBUTION_SQL})
"""

_METRICS_SQL = (
    "count(*) AS n, sqrt(avg((prediction - produksi_ton) ^ 2)) AS rmse, avg(abs(prediction - produksi_ton)) AS mae"
)

MODEL_METRICS_SQL = f"""
SELECT {_METRICS_SQL},
       CASE WHEN var_pop(produksi_ton) > 0 THEN 1 - avg((prediction - produksi_ton) ^ 2) / var_pop(produksi_ton) END AS r2
FROM {_FINITE_GOLD}
"""

ACTUAL_VS_PREDICTED_SQL = f"""
SELECT tahun, count(*) AS n, sum(produksi_ton) AS total_aktual, sum(prediction) AS total_prediksi,
       sum(prediction) - sum(produksi_ton) AS selisih
FROM {_FINITE_GOLD} GROUP BY tahun
"""

ACCURACY_TREND_SQL = f"""
SELECT tahun, {_METRICS_SQL}, avg(persentase_error) AS mean_error_persen FROM {_FINITE_GOLD} GROUP BY tahun
"""

ACCURATE_SHARE_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE akurasi_prediksi IN ('Akurat', 'Sangat Akurat')) AS n_akurat,
       count(*) FILTER (WHERE akurasi_prediksi IN ('Akurat', 'Sangat Akurat')) * 100.0 / NULLIF(count(*), 0) AS persen_akurat
FROM {_GOLD}
"""

ACCURACY_BAND_BY_PROVINCE_SQL = f"""
SELECT provinsi, count(*) FILTER (WHERE akurasi_prediksi = 'Sangat Akurat') AS sangat_akurat,
       count(*) FILTER (WHERE akurasi_prediksi = 'Akurat') AS akurat,
       count(*) FILTER (WHERE akurasi_prediksi = 'Kurang Akurat') AS kurang_akurat, count(*) AS total
FROM {_GOLD} GROUP BY provinsi
"""

_PAIRS_SQL = f"""
(SELECT f.metode, f.estimate_ton, s.produksi_ton FROM harvest_forecasts f
 JOIN ({inputs.SILVER_ONE_PER_REPORT_SQL}) s USING (report_id)
 WHERE {inputs.finite_sql('f.estimate_ton')} AND {inputs.finite_sql('s.produksi_ton')} AND s.produksi_ton > 0)
"""

FORECAST_ACCURACY_BY_METHOD_SQL = f"""
SELECT metode, count(*) AS n, avg(abs(estimate_ton - produksi_ton)) AS mae,
       avg(abs(estimate_ton - produksi_ton) / produksi_ton) * 100 AS mape,
       avg(CASE WHEN abs(estimate_ton - produksi_ton) / produksi_ton < 0.2 THEN 1.0 ELSE 0.0 END) * 100 AS persen_dalam_20
FROM {_PAIRS_SQL} GROUP BY metode
"""

FORECAST_REVISIONS_SQL = """
SELECT report_id, count(*) AS jumlah_forecast,
       arg_min_null(estimate_ton, (issued_at, forecast_id)) AS estimate_awal,
       arg_max_null(estimate_ton, (issued_at, forecast_id)) AS estimate_akhir,
       (arg_max_null(estimate_ton, (issued_at, forecast_id)) - arg_min_null(estimate_ton, (issued_at, forecast_id))) * 100.0
         / NULLIF(arg_min_null(estimate_ton, (issued_at, forecast_id)), 0) AS perubahan_persen
FROM harvest_forecasts GROUP BY report_id HAVING count(*) >= 2
"""

PUBLISH_CATALOG_SQL = f"""
SELECT 'hasil_prediksi' AS table_name, count(*) AS row_count FROM {_GOLD}
UNION ALL SELECT 'summary_provinsi', count(DISTINCT provinsi) FROM {_GOLD}
UNION ALL SELECT 'summary_komoditas', count(*) FROM (SELECT DISTINCT komoditas FROM {_GOLD})
UNION ALL SELECT 'akurasi_model', count(DISTINCT akurasi_prediksi) FROM {_GOLD}
"""

FORECAST_BIAS_BY_PROVINCE_SQL = f"""
SELECT {canonical_sql('s.provinsi')} AS provinsi_kanonik, f.metode, count(*) AS n,
       avg((f.estimate_ton - s.produksi_ton) / s.produksi_ton * 100) AS bias_persen,
       avg(CASE WHEN f.estimate_ton > s.produksi_ton THEN 1.0 ELSE 0.0 END) * 100 AS persen_lebih
FROM harvest_forecasts f JOIN ({inputs.SILVER_ONE_PER_REPORT_SQL}) s USING (report_id)
WHERE {inputs.finite_sql('f.estimate_ton')} AND {inputs.finite_sql('s.produksi_ton')} AND s.produksi_ton > 0
GROUP BY ALL
"""

_LEAD_SQL = "(epoch_us(s.reported_at) - epoch_us(f.issued_at)) / 86400000000.0"
_LEAD_INDEX_SQL = " + ".join(f"CASE WHEN lead_hari >= {float(e)} THEN 1 ELSE 0 END" for e in ops.LEAD_EDGES_DAYS)
_LEAD_LABELS_SQL = "[" + ", ".join(f"'{label}'" for label in ops.lead_band_labels()) + "]"
_FRACTION_OF_PAIR_SQL = "abs(estimate_ton - produksi_ton) / produksi_ton"

FORECAST_LEAD_TIME_SQL = f"""
SELECT metode,
       CASE WHEN grouping(urutan_pita) = 1 THEN '{ops.ALL_BANDS}' ELSE {_LEAD_LABELS_SQL}[urutan_pita + 1] END AS pita_lead,
       urutan_pita, count(*) AS n, avg(lead_hari) AS rata_lead_hari, min(lead_hari) AS min_lead_hari,
       max(lead_hari) AS maks_lead_hari, avg({_FRACTION_OF_PAIR_SQL}) * 100 AS mape,
       avg(CASE WHEN {_FRACTION_OF_PAIR_SQL} < 0.1 THEN 1.0 ELSE 0.0 END) * 100 AS persen_dalam_10,
       avg(CASE WHEN {_FRACTION_OF_PAIR_SQL} < 0.2 THEN 1.0 ELSE 0.0 END) * 100 AS persen_dalam_20,
       avg((estimate_ton - produksi_ton) / produksi_ton * 100) AS bias_persen
FROM (
  SELECT *, {_LEAD_INDEX_SQL} AS urutan_pita FROM (
    SELECT f.metode, f.estimate_ton, s.produksi_ton, {_LEAD_SQL} AS lead_hari
    FROM harvest_forecasts f JOIN ({inputs.SILVER_ONE_PER_REPORT_SQL}) s USING (report_id)
    WHERE {inputs.finite_sql('f.estimate_ton')} AND {inputs.finite_sql('s.produksi_ton')} AND s.produksi_ton > 0))
GROUP BY ROLLUP (metode, urutan_pita)
HAVING grouping(metode) = 0
"""

FORECAST_COVERAGE_SQL = f"""
WITH r AS ({inputs.canonical_silver_sql()}),
f AS (SELECT report_id, count(*) AS n FROM harvest_forecasts GROUP BY report_id)
SELECT r.provinsi_kanonik, r.tahun, count(*) AS jumlah_laporan, count(f.n) AS jumlah_diprakirakan,
       avg(CASE WHEN f.n IS NOT NULL THEN 1.0 ELSE 0.0 END) * 100 AS persen_diprakirakan,
       avg(CASE WHEN f.n IS NULL THEN NULL WHEN f.n >= 2 THEN 1.0 ELSE 0.0 END) * 100 AS persen_diperbarui
FROM r LEFT JOIN f USING (report_id)
GROUP BY r.provinsi_kanonik, r.tahun
"""
