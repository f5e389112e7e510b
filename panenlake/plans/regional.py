"""Regional, district and plot reports for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panenlake.functions.expressions import is_finite
from panenlake.functions.text import canonical_sql, district_name_sql, district_type_sql
from panenlake.operators import cleaning, corrections, plots, regions
from panenlake.operators import reports as ops
from panenlake.plans import inputs
from panenlake.sources import tables


def production_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.production_by_region(inputs.finite_silver(spark, data_dir))


def productivity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.productivity_by_region(inputs.finite_silver(spark, data_dir))


def top_bottom_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_bottom_districts(inputs.finite_silver(spark, data_dir), 5)


def band_counts_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.band_counts_by_commodity(inputs.silver(spark, data_dir))


def commodity_mix_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.commodity_mix_by_province(inputs.canonical_silver(spark, data_dir))


def rank_districts_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rank_districts_by_yield(inputs.canonical_silver(spark, data_dir))


def rolling_three_year_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_three_year_production(inputs.canonical_silver(spark, data_dir))


def province_yoy_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.province_yoy_production(inputs.canonical_silver(spark, data_dir))


def rain_band_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rain_band_yield(inputs.canonical_silver(spark, data_dir, finite_yield=True))


def drilldown_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and yield from the whole region down to province, district and commodity, per year."""
    return regions.drilldown(cleaning.deduped_silver(tables.reports(spark, data_dir)))


def yield_gap_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production that each district loses against the rest of its province, per commodity."""
    rows = cleaning.deduped_silver(tables.reports(spark, data_dir))
    return regions.yield_gap(rows.filter(is_finite("produktivitas")))


def reports_to_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district offices' worklist: every report that Silver drops, and why."""
    return corrections.reports_to_correct(tables.reports(spark, data_dir))


def heavy_hitter_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heavy_hitter_districts(tables.reports(spark, data_dir), 10)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_names(tables.reports(spark, data_dir))


def plot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.plot_history(tables.reports(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_reports(tables.reports(spark, data_dir))


def current_plot_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_plot_harvest(tables.reports(spark, data_dir))


def channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which intake channel resends, delays or sends reports that Silver rejects."""
    return ops.channel_quality(tables.reports(spark, data_dir))


def plot_yield_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot, the spread of yearly yields, flagging plots whose reports swing implausibly.

    The rows are Silver reports with finite measures and yield. They are
    hash-partitioned on plot_id once; dropping resent copies (keyed on plot
    and report, since copies are identical), the per-year and the per-plot
    aggregates all reuse that partitioning, so the job shuffles once. No
    plot is large: the hot district spreads over many plots.
    """
    rows = cleaning.finite_silver(inputs.silver(spark, data_dir)).filter(is_finite("produktivitas"))
    narrow = rows.select("report_id", "plot_id", "tahun", "provinsi", "kabupaten_kota", "komoditas", "produktivitas")
    one_per_report = narrow.repartition("plot_id").dropDuplicates(["plot_id", "report_id"])
    return plots.plot_yield_stability(one_per_report)


# Reference SQL (DuckDB, tables as views under their own names).

PRODUCTION_BY_REGION_SQL = f"""
SELECT provinsi, count(*) AS n, sum(produksi_ton) AS total_produksi,
       sum(produksi_ton) * 100.0 / NULLIF(sum(sum(produksi_ton)) OVER (), 0) AS share_persen
FROM ({inputs.FINITE_SILVER_SQL}) GROUP BY provinsi
"""

PRODUCTIVITY_BY_REGION_SQL = f"""
SELECT provinsi, count(*) AS n, sum(luas_panen_ha) AS total_luas, sum(produksi_ton) AS total_produksi,
       sum(produksi_ton) / NULLIF(sum(luas_panen_ha), 0) AS produktivitas, avg(produktivitas) AS mean_produktivitas
FROM ({inputs.FINITE_SILVER_SQL}) GROUP BY provinsi
"""

_DISTRICT_YIELD_SQL = f"""
SELECT * FROM (SELECT kabupaten_kota, sum(produksi_ton) / NULLIF(sum(luas_panen_ha), 0) AS produktivitas
               FROM ({inputs.FINITE_SILVER_SQL}) GROUP BY kabupaten_kota) WHERE produktivitas IS NOT NULL
"""

TOP_BOTTOM_DISTRICTS_SQL = f"""
WITH y AS ({_DISTRICT_YIELD_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY produktivitas DESC, kabupaten_kota) AS t,
                row_number() OVER (ORDER BY produktivitas ASC, kabupaten_kota) AS b FROM y)
SELECT 'top' AS rank_group, CAST(t AS INTEGER) AS peringkat, kabupaten_kota, produktivitas FROM r WHERE t <= 5
UNION ALL
SELECT 'bottom', CAST(b AS INTEGER), kabupaten_kota, produktivitas FROM r WHERE b <= 5
"""

BAND_COUNTS_BY_COMMODITY_SQL = f"""
SELECT komoditas, kategori_produktivitas, count(*) AS n,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY komoditas) AS persen
FROM ({inputs.SILVER_SQL}) GROUP BY komoditas, kategori_produktivitas
"""

COMMODITY_MIX_BY_PROVINCE_SQL = f"""
SELECT provinsi_kanonik, komoditas_kanonik, count(*) AS n, sum(produksi_ton) AS total_produksi,
       sum(produksi_ton) * 100.0 / NULLIF(sum(sum(produksi_ton)) OVER (PARTITION BY provinsi_kanonik), 0) AS share_persen
FROM ({inputs.canonical_silver_sql()}) GROUP BY provinsi_kanonik, komoditas_kanonik
"""

RANK_DISTRICTS_BY_YIELD_SQL = f"""
SELECT provinsi_kanonik, kabupaten_kota, produktivitas,
       CAST(rank() OVER (PARTITION BY provinsi_kanonik ORDER BY produktivitas DESC) AS INTEGER) AS peringkat
FROM (SELECT provinsi_kanonik, kabupaten_kota, sum(produksi_ton) / NULLIF(sum(luas_panen_ha), 0) AS produktivitas
      FROM ({inputs.canonical_silver_sql()}) GROUP BY provinsi_kanonik, kabupaten_kota)
WHERE produktivitas IS NOT NULL
"""

ROLLING_THREE_YEAR_PRODUCTION_SQL = f"""
SELECT provinsi_kanonik, komoditas_kanonik, tahun, total_produksi,
       sum(total_produksi) OVER (PARTITION BY provinsi_kanonik, komoditas_kanonik ORDER BY tahun
                                 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS total_3_tahun
FROM (SELECT provinsi_kanonik, komoditas_kanonik, tahun, sum(produksi_ton) AS total_produksi
      FROM ({inputs.canonical_silver_sql()}) WHERE tahun IS NOT NULL GROUP BY ALL)
"""

PROVINCE_YOY_PRODUCTION_SQL = f"""
WITH t AS (SELECT provinsi_kanonik, tahun, sum(produksi_ton) AS total_produksi
           FROM ({inputs.canonical_silver_sql()}) WHERE tahun IS NOT NULL GROUP BY ALL)
SELECT a.provinsi_kanonik, a.tahun, a.total_produksi,
       (a.total_produksi - b.total_produksi) * 100.0 / NULLIF(b.total_produksi, 0) AS growth_persen
FROM t a LEFT JOIN t b ON a.provinsi_kanonik = b.provinsi_kanonik AND b.tahun = a.tahun - 1
"""

RAIN_BAND_YIELD_SQL = f"""
SELECT komoditas_kanonik, CAST(floor(curah_hujan_mm / 500) * 500 AS INTEGER) AS band_mm, count(*) AS n,
       sum(produksi_ton) / NULLIF(sum(luas_panen_ha), 0) AS produktivitas, avg(produktivitas) AS mean_produktivitas
FROM ({inputs.canonical_silver_sql(finite_yield=True)}) WHERE {inputs.finite_sql('curah_hujan_mm')}
GROUP BY ALL
"""

_ONE_REPORT_SQL = "SELECT * FROM harvest_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1"

HEAVY_HITTER_DISTRICTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, kabupaten_kota) AS INTEGER) AS peringkat, kabupaten_kota,
         count(*) AS jumlah, count(*) * 100.0 / sum(count(*)) OVER () AS persen
  FROM ({_ONE_REPORT_SQL}) GROUP BY kabupaten_kota)
WHERE peringkat <= 10
"""

NORMALIZE_NAMES_SQL = f"""
SELECT 'provinsi' AS kolom, provinsi AS nilai_asli, {canonical_sql('provinsi')} AS nilai_kanonik, count(*) AS jumlah_baris
FROM harvest_reports GROUP BY provinsi
UNION ALL
SELECT 'komoditas', komoditas, {canonical_sql('komoditas')}, count(*) FROM harvest_reports GROUP BY komoditas
"""

PLOT_HISTORY_SQL = f"""
SELECT plot_id, count(*) AS jumlah_laporan, min(tahun) AS tahun_awal, max(tahun) AS tahun_akhir,
       sum(CASE WHEN {inputs.finite_sql('produksi_ton')} THEN produksi_ton END) AS total_produksi,
       max(reported_at) AS laporan_terakhir
FROM ({_ONE_REPORT_SQL}) GROUP BY plot_id
"""

LATE_REPORTS_SQL = f"""
SELECT report_id, plot_id, tahun, reported_at,
       CAST(floor((epoch_us(reported_at) - epoch_us(make_timestamptz(tahun + 1, 1, 1, 0, 0, 0, 'UTC')))
                  / 86400000000.0) AS INTEGER) AS hari_terlambat
FROM ({_ONE_REPORT_SQL})
WHERE tahun IS NOT NULL AND reported_at >= make_timestamptz(tahun + 2, 1, 1, 0, 0, 0, 'UTC')
"""

CURRENT_PLOT_HARVEST_SQL = """
SELECT plot_id, tahun, report_id, komoditas, luas_panen_ha, produksi_ton, reported_at
FROM harvest_reports WHERE tahun IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plot_id, tahun ORDER BY reported_at DESC, report_id DESC) = 1
"""

_PLOT_YEARS_SQL = f"""
SELECT plot_id, tahun, count(*) AS n_laporan, avg(produktivitas) AS produktivitas,
       min(provinsi_kanonik) AS provinsi_kanonik, min({district_name_sql('kabupaten_kota')}) AS nama_kabupaten,
       min({district_type_sql('kabupaten_kota')}) AS jenis_kabupaten, min(komoditas_kanonik) AS komoditas_kanonik
FROM ({inputs.canonical_silver_sql(finite_yield=True)}) GROUP BY plot_id, tahun
"""

PLOT_YIELD_STABILITY_SQL = f"""
SELECT plot_id, min(provinsi_kanonik) AS provinsi_kanonik, min(nama_kabupaten) AS nama_kabupaten,
       min(jenis_kabupaten) AS jenis_kabupaten, min(komoditas_kanonik) AS komoditas_kanonik,
       count(*) AS jumlah_tahun, CAST(sum(n_laporan) AS BIGINT) AS jumlah_laporan,
       min(tahun) AS tahun_awal, max(tahun) AS tahun_akhir,
       min(produktivitas) AS produktivitas_min, (list(tahun ORDER BY produktivitas, tahun))[1] AS tahun_min,
       max(produktivitas) AS produktivitas_maks, (list(tahun ORDER BY produktivitas DESC, tahun))[1] AS tahun_maks,
       avg(produktivitas) AS produktivitas_rata, stddev_samp(produktivitas) AS simpangan_baku,
       stddev_samp(produktivitas) / NULLIF(avg(produktivitas), 0) AS koefisien_variasi,
       max(produktivitas) / NULLIF(min(produktivitas), 0) AS rasio_maks_min,
       max(produktivitas) / NULLIF(min(produktivitas), 0) >= {plots.SWING_RATIO} AS ayunan_tak_wajar
FROM ({_PLOT_YEARS_SQL}) GROUP BY plot_id
"""

CHANNEL_QUALITY_SQL = f"""
SELECT sumber, CAST(sum(salinan) AS BIGINT) AS jumlah_baris, count(*) AS jumlah_laporan,
       avg(CASE WHEN salinan > 1 THEN 1.0 ELSE 0.0 END) * 100 AS persen_dikirim_ulang,
       avg(CASE WHEN terlambat THEN 1.0 WHEN NOT terlambat THEN 0.0 END) * 100 AS persen_terlambat,
       avg(CASE WHEN lolos THEN 1.0 ELSE 0.0 END) * 100 AS persen_lolos_silver
FROM (
  SELECT report_id, sumber, count(*) AS salinan,
         bool_or(CASE WHEN tahun IS NOT NULL THEN reported_at >= make_timestamptz(tahun + 2, 1, 1, 0, 0, 0, 'UTC') END)
           AS terlambat,
         bool_or(COALESCE({inputs.COMPLETE_REPORT_SQL} AND {inputs.YIELD_SQL} > 0, false)) AS lolos
  FROM harvest_reports GROUP BY report_id, sumber)
GROUP BY sumber
"""

_PLACED_SQL = f"""
SELECT report_id, provinsi_kanonik AS provinsi, {district_name_sql('kabupaten_kota')} AS kabupaten_kota,
       {district_type_sql('kabupaten_kota')} AS jenis, komoditas_kanonik AS komoditas, tahun, luas_panen_ha, produksi_ton, produktivitas
"""

DRILLDOWN_PRODUCTION_SQL = f"""
WITH r AS ({_PLACED_SQL} FROM ({inputs.canonical_silver_sql()})),
g AS (
  SELECT 3 - grouping(provinsi) - grouping(kabupaten_kota) - grouping(komoditas) AS tingkat, provinsi, kabupaten_kota, jenis, komoditas, tahun,
         count(*) AS n, sum(luas_panen_ha) AS total_luas, sum(produksi_ton) AS total_produksi
  FROM r GROUP BY GROUPING SETS ((), (tahun), (provinsi), (provinsi, tahun), (provinsi, kabupaten_kota, jenis), (provinsi, kabupaten_kota, jenis, tahun),
    (provinsi, kabupaten_kota, jenis, komoditas), (provinsi, kabupaten_kota, jenis, komoditas, tahun)))
SELECT g.tingkat::INTEGER AS tingkat, g.provinsi, g.kabupaten_kota, g.jenis, g.komoditas, g.tahun, g.n, g.total_luas, g.total_produksi,
       g.total_produksi / NULLIF(g.total_luas, 0) AS produktivitas, g.total_produksi * 100 / NULLIF(p.total_produksi, 0) AS share_persen
FROM g JOIN g p ON p.tingkat = greatest(g.tingkat - 1, 0) AND p.tahun IS NOT DISTINCT FROM g.tahun AND (g.tingkat < 2 OR p.provinsi = g.provinsi)
  AND (g.tingkat < 3 OR (p.kabupaten_kota = g.kabupaten_kota AND p.jenis = g.jenis))
"""

YIELD_GAP_BY_DISTRICT_SQL = f"""
WITH r AS ({_PLACED_SQL} FROM ({inputs.canonical_silver_sql(finite_yield=True)})),
m AS (SELECT komoditas, median(produktivitas) AS m FROM r GROUP BY 1),
u AS (SELECT r.* FROM r JOIN m USING (komoditas) WHERE produktivitas <= 100 * m.m AND luas_panen_ha > 0),
d AS (SELECT provinsi, kabupaten_kota, jenis, komoditas, count(*) AS n, sum(luas_panen_ha) AS total_luas, sum(produksi_ton) / sum(luas_panen_ha) AS produktivitas
      FROM u GROUP BY ALL),
o AS (SELECT d.provinsi, d.kabupaten_kota, d.jenis, d.komoditas, sum(u.produksi_ton) / sum(u.luas_panen_ha) AS produktivitas_lain
      FROM d JOIN u ON u.provinsi = d.provinsi AND u.komoditas = d.komoditas AND (u.kabupaten_kota <> d.kabupaten_kota OR u.jenis <> d.jenis) GROUP BY ALL)
SELECT d.*, produktivitas_lain, CASE WHEN produktivitas_lain IS NOT NULL THEN greatest((produktivitas_lain - produktivitas) * total_luas, 0) END AS potensi_ton
FROM d LEFT JOIN o USING (provinsi, kabupaten_kota, jenis, komoditas)
"""

_MISSING_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL{f' OR isnan({c})' if c in inputs.REPORT_DOUBLES else ''} THEN '{c}' END" for c in tables.REPORT_COLUMNS
)


def _proposed_sql(col: str) -> str:
    return (
        f"CASE WHEN d.{col} IS NULL THEN (SELECT CASE WHEN count(DISTINCT {canonical_sql(f'o.{col}')}) = 1 THEN min({canonical_sql(f'o.{col}')}) END "
        f"FROM harvest_reports o WHERE o.plot_id = d.plot_id) END AS usulan_{col}"
    )


REPORTS_TO_CORRECT_SQL = f"""
WITH d AS (SELECT *, list_filter([{_MISSING_SQL}], lambda x: x IS NOT NULL) AS kosong FROM ({_ONE_REPORT_SQL})
           WHERE NOT coalesce({inputs.COMPLETE_REPORT_SQL} AND {inputs.YIELD_SQL} > 0, false))
SELECT report_id, plot_id, kabupaten_kota, sumber, CASE WHEN len(kosong) = 0 THEN ['produktivitas'] ELSE kosong END AS masalah,
       {_proposed_sql('provinsi')}, {_proposed_sql('komoditas')}
FROM d
"""
