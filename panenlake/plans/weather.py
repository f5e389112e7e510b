"""Yield against weather, yield outliers and yield trends, per canonical commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panenlake.functions.expressions import is_finite
from panenlake.functions.text import canonical_sql, canonical_text
from panenlake.operators import stats
from panenlake.operators.cleaning import with_canonical_names
from panenlake.plans import inputs
from panenlake.sources import tables

WEATHER = ("curah_hujan_mm", "kelembapan_pct", "suhu_celsius")
GROUP = "komoditas_kanonik"


def _weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.canonical_silver(spark, data_dir, finite_yield=True)
    return rows.filter(is_finite(WEATHER[0]) & is_finite(WEATHER[1]) & is_finite(WEATHER[2]))


def weather_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    features = {"r_hujan": WEATHER[0], "r_kelembapan": WEATHER[1], "r_suhu": WEATHER[2]}
    return stats.pearson_by_group(_weather_rows(spark, data_dir), GROUP, "produktivitas", features)


def weather_yield_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ols_by_group(_weather_rows(spark, data_dir), GROUP, "produktivitas", WEATHER)


def yield_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.canonical_silver(spark, data_dir, finite_yield=True)
    return stats.zscore_outliers(rows, GROUP, "produktivitas", "report_id", 3.0)


def unit_slip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose yield is infinite or exceeds 100 times their commodity's exact median over finite reports."""
    rows = with_canonical_names(inputs.silver_one_per_report(spark, data_dir), ["komoditas"])
    typical = rows.filter(is_finite("luas_panen_ha") & is_finite("produksi_ton") & is_finite("produktivitas"))
    return stats.ratio_to_median(rows, GROUP, "produktivitas", "report_id", 100.0, typical)


def commodity_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical province and commodity, whether yield is rising or falling over the harvest years.

    Reports that ``unit_slip_anomalies`` flags (production entered in
    kilograms) are left out first, since one of them would outweigh a whole
    year of correct reports in the yearly sums. The anti-join is on
    report_id, on which the one-row-per-report step has already partitioned
    the rows; the slip list grows with the data, so its join strategy is
    left to adaptive execution rather than forced to a broadcast.
    """
    rows = inputs.canonical_silver(spark, data_dir, finite_yield=True)
    slips = stats.ratio_to_median(rows, GROUP, "produktivitas", "report_id", 100.0).select("report_id")
    return stats.yield_trend(rows.join(slips, "report_id", "left_anti"))


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.canonical_silver(spark, data_dir, finite_yield=True)
    return stats.approx_quantiles(rows, GROUP, "produktivitas")


def approx_distinct_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct plots per canonical province, over all reports."""
    rows = tables.reports(spark, data_dir).select(canonical_text("provinsi").alias("provinsi_kanonik"), "plot_id")
    return stats.approx_distinct(rows, "provinsi_kanonik", "plot_id", "plots")


# Reference SQL (DuckDB, tables as views under their own names).

_WEATHER_ROWS_SQL = (
    f"SELECT * FROM ({inputs.canonical_silver_sql(finite_yield=True)}) "
    f"WHERE {' AND '.join(inputs.finite_sql(c) for c in WEATHER)}"
)


def _corr_sql(col: str) -> str:
    return (
        f"CASE WHEN count(*) >= 2 AND var_pop(produktivitas) > 0 AND var_pop({col}) > 0 "
        f"THEN corr(produktivitas, {col}) END"
    )


WEATHER_YIELD_CORRELATION_SQL = f"""
SELECT komoditas_kanonik, count(*) AS n, {_corr_sql('curah_hujan_mm')} AS r_hujan,
       {_corr_sql('kelembapan_pct')} AS r_kelembapan, {_corr_sql('suhu_celsius')} AS r_suhu
FROM ({_WEATHER_ROWS_SQL}) GROUP BY komoditas_kanonik
"""

YIELD_ZSCORE_OUTLIERS_SQL = f"""
WITH r AS ({inputs.canonical_silver_sql(finite_yield=True)}),
s AS (SELECT komoditas_kanonik, avg(produktivitas) AS m, stddev_samp(produktivitas) AS sd FROM r GROUP BY 1),
z AS (SELECT r.report_id, r.komoditas_kanonik, r.produktivitas,
             CASE WHEN s.sd <> 0 THEN (r.produktivitas - s.m) / s.sd END AS z
      FROM r JOIN s USING (komoditas_kanonik))
SELECT * FROM z WHERE abs(z) > 3
"""

UNIT_SLIP_ANOMALIES_SQL = f"""
WITH r AS (SELECT report_id, {canonical_sql('komoditas')} AS komoditas_kanonik, luas_panen_ha, produksi_ton, produktivitas
           FROM ({inputs.SILVER_ONE_PER_REPORT_SQL})),
m AS (SELECT komoditas_kanonik, median(produktivitas) AS median_komoditas FROM r
      WHERE {' AND '.join(inputs.finite_sql(c) for c in ('luas_panen_ha', 'produksi_ton', 'produktivitas'))} GROUP BY 1)
SELECT r.report_id, r.komoditas_kanonik, r.produktivitas, m.median_komoditas,
       r.produktivitas / NULLIF(m.median_komoditas, 0) AS rasio
FROM r LEFT JOIN m USING (komoditas_kanonik)
WHERE NOT isnan(r.produktivitas) AND (isinf(r.produktivitas) OR r.produktivitas > m.median_komoditas * 100)
"""

COMMODITY_YIELD_TREND_SQL = f"""
WITH r AS ({inputs.canonical_silver_sql(finite_yield=True)}),
m AS (SELECT komoditas_kanonik, median(produktivitas) AS median_komoditas FROM r GROUP BY 1),
slips AS (SELECT r.report_id FROM r JOIN m USING (komoditas_kanonik) WHERE r.produktivitas > m.median_komoditas * 100),
y AS (
  SELECT provinsi_kanonik, komoditas_kanonik, tahun, count(*) AS n,
         sum(produksi_ton) / NULLIF(sum(luas_panen_ha), 0) AS produktivitas
  FROM r WHERE report_id NOT IN (SELECT report_id FROM slips) AND tahun IS NOT NULL
  GROUP BY provinsi_kanonik, komoditas_kanonik, tahun)
SELECT provinsi_kanonik, komoditas_kanonik, count(*) AS jumlah_tahun, CAST(sum(n) AS BIGINT) AS jumlah_laporan,
       min(tahun) AS tahun_awal, max(tahun) AS tahun_akhir, avg(produktivitas) AS produktivitas_rata,
       regr_slope(produktivitas, tahun) AS kenaikan_per_tahun,
       regr_slope(produktivitas, tahun) * 100 / NULLIF(avg(produktivitas), 0) AS persen_per_tahun,
       regr_r2(produktivitas, tahun) AS r2_tren
FROM y WHERE produktivitas IS NOT NULL
GROUP BY provinsi_kanonik, komoditas_kanonik
"""
