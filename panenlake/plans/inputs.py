"""Shared inputs of the jobs: Silver and Gold views derived from the lake tables.

These are lazy DataFrames; nothing runs until a job acts on them, and
Catalyst prunes each one to the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panenlake.functions.expressions import is_finite
from panenlake.functions.text import canonical_sql
from panenlake.operators import cleaning
from panenlake.operators.gold import gold_from_forecasts
from panenlake.sources import tables


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver long table: refined reports, repeats included."""
    return cleaning.refine_long(tables.reports(spark, data_dir))


def finite_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with finite area and production, repeats included."""
    return cleaning.finite_silver(silver(spark, data_dir))


def silver_one_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rules applied to one row per report."""
    return cleaning.silver_one_per_report(tables.reports(spark, data_dir))


def canonical_silver(spark: SparkSession, data_dir: str, finite_yield: bool = False) -> DataFrame:
    """One Silver row per report with finite area and production, plus canonical province and commodity.

    With ``finite_yield`` the yield must be finite too.
    """
    rows = cleaning.deduped_silver(tables.reports(spark, data_dir))
    if finite_yield:
        rows = rows.filter(is_finite("produktivitas"))
    return cleaning.with_canonical_names(rows)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: Silver rows scored with their latest issued forecast."""
    return gold_from_forecasts(silver(spark, data_dir), tables.forecasts(spark, data_dir))


# Reference SQL for DuckDB over the lake tables registered as views under
# their own names. The fragments below are the SQL forms of the views above.

REPORT_DOUBLES = ("luas_panen_ha", "produksi_ton", "curah_hujan_mm", "kelembapan_pct", "suhu_celsius")
COMPLETE_REPORT_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in tables.REPORT_COLUMNS] + [f"NOT isnan({c})" for c in REPORT_DOUBLES]
)
YIELD_SQL = "produksi_ton / NULLIF(luas_panen_ha, 0)"
BAND_SQL = "CASE WHEN produktivitas >= 5 THEN 'Tinggi' WHEN produktivitas >= 3 THEN 'Sedang' ELSE 'Rendah' END"


def finite_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col}))"


SILVER_SQL = (
    f"SELECT *, {BAND_SQL} AS kategori_produktivitas FROM ("
    f"SELECT *, {YIELD_SQL} AS produktivitas FROM harvest_reports WHERE {COMPLETE_REPORT_SQL}"
    ") WHERE produktivitas > 0"
)
FINITE_SILVER_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE {finite_sql('luas_panen_ha')} AND {finite_sql('produksi_ton')}"
_ONE_PER_REPORT_SQL = "SELECT * FROM harvest_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1"
SILVER_ONE_PER_REPORT_SQL = SILVER_SQL.replace("FROM harvest_reports", f"FROM ({_ONE_PER_REPORT_SQL})")


def canonical_silver_sql(finite_yield: bool = False) -> str:
    """One Silver row per report with finite measures, plus canonical province and commodity."""
    extra = f" AND {finite_sql('produktivitas')}" if finite_yield else ""
    return (
        f"SELECT *, {canonical_sql('provinsi')} AS provinsi_kanonik, {canonical_sql('komoditas')} AS komoditas_kanonik "
        f"FROM ({SILVER_ONE_PER_REPORT_SQL}) WHERE {finite_sql('luas_panen_ha')} AND {finite_sql('produksi_ton')}{extra}"
    )


_LATEST_FORECAST_SQL = (
    "SELECT report_id, estimate_ton AS prediction FROM harvest_forecasts "
    "QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC, forecast_id DESC) = 1"
)
_FRACTION_SQL = "abs(s.produksi_ton - f.prediction) / NULLIF(s.produksi_ton, 0)"
GOLD_SQL = (
    "SELECT s.report_id, s.provinsi, s.tahun, s.komoditas, s.luas_panen_ha, s.produksi_ton, f.prediction, "
    f"CASE WHEN isnan({_FRACTION_SQL}) THEN 'Kurang Akurat' WHEN {_FRACTION_SQL} < 0.1 THEN 'Sangat Akurat' "
    f"WHEN {_FRACTION_SQL} < 0.2 THEN 'Akurat' ELSE 'Kurang Akurat' END AS akurasi_prediksi, "
    f"{_FRACTION_SQL} * 100 AS persentase_error "
    f"FROM ({SILVER_SQL}) s JOIN ({_LATEST_FORECAST_SQL}) f USING (report_id)"
)
