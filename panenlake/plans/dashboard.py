"""Tables behind the dashboard: the warehouse's star schema and the outlook of running seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite
from panenlake.functions.text import canonical_sql, district_name_sql, district_type_sql
from panenlake.operators import panel, star
from panenlake.operators.cleaning import with_canonical_names
from panenlake.operators.seasons import season_outlook as outlook
from panenlake.plans import inputs
from panenlake.plans.weather import UNIT_SLIP_ANOMALIES_SQL, unit_slip_anomalies
from panenlake.session import workspace
from panenlake.sources import files, tables


def star_schema_job(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Write two dimension and three fact tables below ``root``, replacing earlier ones; returns their folders.

    Facts are stored first and dimensions are made from them, so that no fact lacks its region or commodity.
    """
    harvests = star.with_commodity(star.with_region(inputs.silver_one_per_report(spark, data_dir)))
    rice = star.with_commodity(star.with_region(panel.unpivot(tables.district_panel(spark, data_dir)).distinct().withColumn("komoditas", F.lit("Padi"))))
    folders = {name: f"{root}/{name}" for name in ("fakta_panen", "fakta_prediksi", "fakta_padi", "dim_wilayah", "dim_komoditas")}
    named = {"fakta_panen": harvests, "fakta_padi": rice}
    for name, rows in named.items():
        files.write_parquet(rows, f"{root}/named/{name}")
        named[name] = spark.read.schema(rows.schema).parquet(f"{root}/named/{name}")
        files.write_parquet(named[name].drop(*star.REGION, "komoditas"), folders[name])
    ids = named["fakta_panen"].select("report_id", "wilayah_id", "komoditas_id")
    files.write_parquet(tables.forecasts(spark, data_dir).join(ids, "report_id"), folders["fakta_prediksi"])

    regions = star.dimension(list(named.values()), "wilayah_id", star.REGION)
    files.write_parquet(regions, folders["dim_wilayah"])
    files.write_parquet(star.dimension(list(named.values()), "komoditas_id", ("komoditas",)), folders["dim_komoditas"])
    return folders


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region of the warehouse, with the number of harvests, forecasts and rice figures that refer to it."""
    folders = star_schema_job(spark, data_dir, workspace(spark, "gold/star"))
    facts = {f"jumlah_{name}": spark.read.parquet(folders[f"fakta_{name}"]) for name in ("panen", "prediksi", "padi")}
    return star.with_fact_counts(spark.read.parquet(folders["dim_wilayah"]), facts)


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's production as known month by month, without the reports that were entered in kilograms."""
    reports = with_canonical_names(inputs.silver_one_per_report(spark, data_dir).where(is_finite("produksi_ton")), ["komoditas"])
    slips = unit_slip_anomalies(spark, data_dir).select("report_id")
    return outlook(reports.join(slips, "report_id", "left_anti"), tables.forecasts(spark, data_dir).where(is_finite("estimate_ton")))


# Reference SQL (DuckDB, tables as views under their own names).

_REGION_SQL = ", ".join([
    f"{canonical_sql('provinsi')} AS provinsi",
    *(f"{name(canonical_sql('kabupaten_kota'))} AS {column}" for name, column in ((district_name_sql, "kabupaten_kota"), (district_type_sql, "jenis"))),
])
_PANEL_YEARS_SQL = " UNION ALL ".join(
    f"SELECT provinsi, kabupaten_kota, {y} AS tahun, CAST(luas_panen_{y} AS DOUBLE) AS a, CAST(produksi_padi_{y} AS DOUBLE) AS p FROM district_panel"
    for y in tables.PANEL_YEARS
)

#: The regions without their ids, which are hashes.
REGIONS_OF_FACTS_SQL = f"""
WITH panen AS (SELECT report_id, {_REGION_SQL} FROM ({inputs.SILVER_ONE_PER_REPORT_SQL})),
facts AS (
  SELECT * EXCLUDE report_id, 1 AS panen, 0 AS prediksi, 0 AS padi FROM panen
  UNION ALL SELECT provinsi, kabupaten_kota, jenis, 0, 1, 0 FROM panen JOIN harvest_forecasts USING (report_id)
  UNION ALL SELECT {_REGION_SQL}, 0, 0, 1 FROM (SELECT DISTINCT * FROM ({_PANEL_YEARS_SQL})))
SELECT provinsi, kabupaten_kota, jenis, CAST(sum(panen) AS BIGINT) AS jumlah_panen, CAST(sum(prediksi) AS BIGINT) AS jumlah_prediksi,
       CAST(sum(padi) AS BIGINT) AS jumlah_padi
FROM facts GROUP BY ALL
"""

SEASON_OUTLOOK_SQL = f"""
WITH r AS (SELECT report_id, {canonical_sql('komoditas')} AS komoditas_kanonik, tahun, produksi_ton, reported_at
           FROM ({inputs.SILVER_ONE_PER_REPORT_SQL})
           WHERE {inputs.finite_sql('produksi_ton')} AND report_id NOT IN (SELECT report_id FROM ({UNIT_SLIP_ANOMALIES_SQL}))),
m AS (SELECT r.*, CAST(make_date(tahun, 1, 1) + to_months(CAST(i AS INTEGER)) AS DATE) AS tanggal FROM r, range(1, 25) t(i)),
f AS (SELECT m.report_id, m.tanggal, f.estimate_ton FROM m JOIN harvest_forecasts f USING (report_id)
      WHERE m.reported_at >= CAST(m.tanggal AS TIMESTAMPTZ) AND f.issued_at < CAST(m.tanggal AS TIMESTAMPTZ) AND {inputs.finite_sql('f.estimate_ton')}
      QUALIFY row_number() OVER (PARTITION BY m.report_id, m.tanggal ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1),
s AS (SELECT komoditas_kanonik, tahun, tanggal,
             coalesce(sum(produksi_ton) FILTER (reported_at < CAST(tanggal AS TIMESTAMPTZ)), 0) AS terlapor_ton,
             count(estimate_ton) AS jumlah_perkiraan, coalesce(sum(estimate_ton), 0) AS perkiraan_ton, sum(produksi_ton) AS akhir_ton
      FROM m LEFT JOIN f USING (report_id, tanggal) GROUP BY ALL)
SELECT *, (terlapor_ton + perkiraan_ton) * 100 / nullif(akhir_ton, 0) AS persen_tercakup FROM s
"""
