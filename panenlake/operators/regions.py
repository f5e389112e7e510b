"""Production by region on several levels, and where better yields would pay most.

Spellings are grouped as they come and made canonical afterwards, so that the
text work is done once for each spelling, not for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panenlake.functions.expressions import safe_ratio
from panenlake.functions.text import canonical_text, district_name, district_type
from panenlake.operators.stats import exact_median

PLACE = ("provinsi", "kabupaten_kota", "jenis")


def totals_by_name(reports: DataFrame, *by: str) -> DataFrame:
    """Reports, area and production per canonical province, district and type, and per ``by``."""
    sums = [F.sum("luas_panen_ha").alias("total_luas"), F.sum("produksi_ton").alias("total_produksi")]
    raw = reports.groupBy("provinsi", "kabupaten_kota", *by).agg(F.count(F.lit(1)).alias("n"), *sums)
    return raw.select(canonical_text("provinsi").alias("provinsi"), district_name("kabupaten_kota").alias("kabupaten_kota"),
                      district_type("kabupaten_kota").alias("jenis"), *by, "n", "total_luas", "total_produksi")


def drilldown(reports: DataFrame) -> DataFrame:
    """Production from the whole region (``tingkat`` 0) down to province, district and commodity (3), per year and over all years.

    ``share_persen`` is a group's share of the group above it in the same year.
    All levels come from one aggregate over the grouped spellings.
    """
    totals = totals_by_name(reports, "komoditas", "tahun").withColumn("komoditas", canonical_text("komoditas"))
    levels = [[], ["provinsi"], [*PLACE], [*PLACE, "komoditas"]]
    keys = [*PLACE, "komoditas", "tahun"]
    level = F.lit(3) - F.grouping("provinsi") - F.grouping("kabupaten_kota") - F.grouping("komoditas")
    rows = totals.groupingSets([[F.col(c) for c in (*own, *year)] for own in levels for year in ([], ["tahun"])], *keys).agg(
        level.cast("int").alias("tingkat"), F.sum("n").alias("n"), F.sum("total_luas").alias("total_luas"), F.sum("total_produksi").alias("total_produksi"))
    above = Window.partitionBy("tingkat", "tahun", F.when(F.col("tingkat") > 1, F.col("provinsi")),
                               *[F.when(F.col("tingkat") > 2, F.col(c)) for c in PLACE[1:]])
    return rows.select("tingkat", *keys, "n", "total_luas", "total_produksi", safe_ratio("total_produksi", "total_luas").alias("produktivitas"),
                       safe_ratio(F.col("total_produksi") * 100, F.sum("total_produksi").over(above)).alias("share_persen"))


def yield_gap(reports: DataFrame, slip_factor: float = 100.0) -> DataFrame:
    """Per district and commodity, what a yield like that of the province's other districts would add.

    Reports whose yield exceeds ``slip_factor`` times their commodity's median are
    left out. The others' totals are the province's less the district's own.
    """
    rows = reports.withColumn("komoditas", canonical_text("komoditas"))
    usual = rows.join(exact_median(rows, "komoditas", "produktivitas"), "komoditas").where(F.col("produktivitas") <= F.col("median") * slip_factor)
    usual = totals_by_name(usual.where("luas_panen_ha > 0"), "komoditas")
    own = usual.groupBy(*PLACE, "komoditas").agg(*[F.sum(c).alias(c) for c in ("n", "total_luas", "total_produksi")])
    province = Window.partitionBy("provinsi", "komoditas")
    area, production = (F.sum(c).over(province) - F.col(c) for c in ("total_luas", "total_produksi"))
    others = F.when(F.count(F.lit(1)).over(province) > 1, safe_ratio(production, area))
    rates = own.select("*", safe_ratio("total_produksi", "total_luas").alias("produktivitas"), others.alias("produktivitas_lain"))
    gap = (F.col("produktivitas_lain") - F.col("produktivitas")) * F.col("total_luas")
    return rates.select(*PLACE, "komoditas", "n", "total_luas", "produktivitas", "produktivitas_lain",
                        F.when(gap < 0, 0.0).otherwise(gap).alias("potensi_ton"))
