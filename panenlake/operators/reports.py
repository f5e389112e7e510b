"""Aggregated reports over the Silver long table and the raw reports.

Every report groups first and only then applies window functions, so a
window never sees more rows than there are groups (provinces, districts,
commodities, years). Grouping uses Spark's partial aggregation: each task
combines its own rows before the shuffle, which keeps a hot district or
commodity from landing whole in one task.

No report sends all of its groups to one task. A share of the whole table
divides by a scalar subquery over the grouped result (Spark reuses the
grouping's shuffle for it), and top-k reports use ``orderBy().limit(k)``,
which keeps k rows per task and merges only those; ranks are then numbered
over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite, safe_ratio
from panenlake.functions.text import canonical_text
from panenlake.operators.cleaning import one_per_report, passes_silver, weighted_yield


def _share(col: str, per: Window):
    """col * 100 / the column's total within each window partition ``per``."""
    return safe_ratio(F.col(col) * F.lit(100.0), F.sum(col).over(per))


def _share_of_all(grouped: DataFrame, col: str):
    """col * 100 / the column's total over the whole grouped table, as a scalar subquery."""
    return safe_ratio(F.col(col) * F.lit(100.0), grouped.agg(F.sum(col)).scalar())


def production_by_region(silver: DataFrame, by: str = "provinsi") -> DataFrame:
    """Total production per region and its share of the overall total."""
    agg = silver.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.sum("produksi_ton").alias("total_produksi"))
    return agg.select(by, "n", "total_produksi", _share_of_all(agg, "total_produksi").alias("share_persen"))


def productivity_by_region(silver: DataFrame, by: str = "provinsi") -> DataFrame:
    """Rows, area, production and area-weighted yield per region, beside the mean of row yields."""
    return silver.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("luas_panen_ha").alias("total_luas"),
        F.sum("produksi_ton").alias("total_produksi"),
        weighted_yield().alias("produktivitas"),
        F.avg("produktivitas").alias("mean_produktivitas"),
    )


def _first_k(df: DataFrame, order: list, k: int, label: str, cols: list[str]) -> DataFrame:
    """The first k rows of ``df`` in ``order``, numbered 1..k as ``peringkat``.

    The limit runs as a distributed top-k; the numbering window then sees at most k rows.
    """
    first = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return first.select(F.lit(label).alias("rank_group"), rank.alias("peringkat"), *cols)


def top_bottom(df: DataFrame, key: str, measure: str, k: int = 5) -> DataFrame:
    """The k highest and k lowest rows by ``measure``, ties broken by ``key`` ascending."""
    tops = _first_k(df, [F.col(measure).desc(), F.col(key).asc()], k, "top", [key, measure])
    bottoms = _first_k(df, [F.col(measure).asc(), F.col(key).asc()], k, "bottom", [key, measure])
    return tops.unionByName(bottoms)


def district_yields(silver: DataFrame, by=("kabupaten_kota",)) -> DataFrame:
    """Area-weighted yield per group, leaving out groups whose area sums to 0."""
    agg = silver.groupBy(*by).agg(weighted_yield().alias("produktivitas"))
    return agg.filter(F.col("produktivitas").isNotNull())


def top_bottom_districts(silver: DataFrame, k: int = 5) -> DataFrame:
    return top_bottom(district_yields(silver), "kabupaten_kota", "produktivitas", k)


def band_counts_by_commodity(silver: DataFrame) -> DataFrame:
    """Rows per (commodity, yield band) and their share of the commodity's rows."""
    agg = silver.groupBy("komoditas", "kategori_produktivitas").agg(F.count(F.lit(1)).alias("n"))
    per_commodity = Window.partitionBy("komoditas")
    return agg.select("komoditas", "kategori_produktivitas", "n", _share("n", per_commodity).alias("persen"))


def commodity_mix_by_province(silver: DataFrame) -> DataFrame:
    """Each canonical commodity's share of its canonical province's production."""
    agg = silver.groupBy("provinsi_kanonik", "komoditas_kanonik").agg(
        F.count(F.lit(1)).alias("n"), F.sum("produksi_ton").alias("total_produksi")
    )
    per_province = Window.partitionBy("provinsi_kanonik")
    return agg.select(
        "provinsi_kanonik", "komoditas_kanonik", "n", "total_produksi", _share("total_produksi", per_province).alias("share_persen")
    )


def rank_districts_by_yield(silver: DataFrame) -> DataFrame:
    """Rank districts within their province by area-weighted yield; ties share a rank (1, 2, 2, 4)."""
    yields = district_yields(silver, by=("provinsi_kanonik", "kabupaten_kota"))
    w = Window.partitionBy("provinsi_kanonik").orderBy(F.col("produktivitas").desc())
    return yields.select("provinsi_kanonik", "kabupaten_kota", "produktivitas", F.rank().over(w).alias("peringkat"))


def rolling_three_year_production(silver: DataFrame) -> DataFrame:
    """Production per (province, commodity, year) with the total of that year and the two before."""
    agg = silver.filter(F.col("tahun").isNotNull()).groupBy("provinsi_kanonik", "komoditas_kanonik", "tahun").agg(
        F.sum("produksi_ton").alias("total_produksi")
    )
    w = Window.partitionBy("provinsi_kanonik", "komoditas_kanonik").orderBy("tahun").rangeBetween(-2, 0)
    return agg.select("provinsi_kanonik", "komoditas_kanonik", "tahun", "total_produksi",
                      F.sum("total_produksi").over(w).alias("total_3_tahun"))


def province_yoy_production(silver: DataFrame) -> DataFrame:
    """Production per (province, year) and its growth over the calendar year before."""
    agg = silver.filter(F.col("tahun").isNotNull()).groupBy("provinsi_kanonik", "tahun").agg(
        F.sum("produksi_ton").alias("total_produksi")
    )
    # A frame of exactly one year back is empty, hence null, when that year has no rows.
    previous = F.sum("total_produksi").over(Window.partitionBy("provinsi_kanonik").orderBy("tahun").rangeBetween(-1, -1))
    growth = safe_ratio((F.col("total_produksi") - previous) * F.lit(100.0), previous)
    return agg.select("provinsi_kanonik", "tahun", "total_produksi", growth.alias("growth_persen"))


RAIN_BAND_MM = 500


def rain_band_yield(silver: DataFrame, band_mm: int = RAIN_BAND_MM) -> DataFrame:
    """Yield per canonical commodity and rainfall band of ``band_mm`` millimetres."""
    rows = silver.filter(is_finite("curah_hujan_mm"))
    band = (F.floor(F.col("curah_hujan_mm") / band_mm) * band_mm).cast("int")
    return rows.groupBy("komoditas_kanonik", band.alias("band_mm")).agg(
        F.count(F.lit(1)).alias("n"),
        weighted_yield().alias("produktivitas"),
        F.avg("produktivitas").alias("mean_produktivitas"),
    )


def heavy_hitter_districts(reports: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the most distinct reports, and their share of all reports."""
    counts = one_per_report(reports.select("report_id", "kabupaten_kota")).groupBy("kabupaten_kota").agg(
        F.count(F.lit(1)).alias("jumlah")
    )
    shared = counts.select("kabupaten_kota", "jumlah", _share_of_all(counts, "jumlah").alias("persen"))
    ranked = _first_k(shared, [F.col("jumlah").desc(), F.col("kabupaten_kota").asc()], k, "top",
                      ["kabupaten_kota", "jumlah", "persen"])
    return ranked.drop("rank_group")


def normalize_names(reports: DataFrame, cols=("provinsi", "komoditas")) -> DataFrame:
    """Every distinct spelling of each name column, with its canonical form and row count."""
    parts = []
    for c in cols:
        counts = reports.groupBy(F.col(c).alias("nilai_asli")).agg(F.count(F.lit(1)).alias("jumlah_baris"))
        parts.append(
            counts.select(F.lit(c).alias("kolom"), "nilai_asli", canonical_text("nilai_asli").alias("nilai_kanonik"), "jumlah_baris")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plot_history(reports: DataFrame) -> DataFrame:
    """Per plot: distinct reports, first and last harvest year, finite production total, latest report."""
    one = one_per_report(reports.select("report_id", "plot_id", "tahun", "produksi_ton", "reported_at"))
    return one.groupBy("plot_id").agg(
        F.count(F.lit(1)).alias("jumlah_laporan"),
        F.min("tahun").alias("tahun_awal"),
        F.max("tahun").alias("tahun_akhir"),
        F.sum(F.when(is_finite("produksi_ton"), F.col("produksi_ton"))).alias("total_produksi"),
        F.max("reported_at").alias("laporan_terakhir"),
    )


def year_start(year_col) -> F.Column:
    """00:00 UTC on 1 January of the given year, whatever the session time zone."""
    return F.make_timestamp(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


MICROS_PER_DAY = 86_400_000_000


def with_lateness(reports: DataFrame) -> DataFrame:
    """Add ``is_late`` (on or after 1 January of tahun + 2) and whole days since 1 January of tahun + 1."""
    due = year_start(F.col("tahun") + 1)
    late_from = year_start(F.col("tahun") + 2)
    days = F.floor((F.unix_micros("reported_at") - F.unix_micros(due)) / F.lit(MICROS_PER_DAY)).cast("int")
    return reports.withColumn("is_late", F.col("reported_at") >= late_from).withColumn("hari_terlambat", days)


LATE_COLUMNS = ("report_id", "plot_id", "tahun", "reported_at", "hari_terlambat")


def late_reports(reports: DataFrame) -> DataFrame:
    """Reports that arrived more than a full year after their harvest year ended.

    Copies are late when their original is, so they are removed from the few late rows only.
    """
    flagged = with_lateness(reports.select("report_id", "plot_id", "tahun", "reported_at").filter(F.col("tahun").isNotNull()))
    return one_per_report(flagged.filter("is_late")).select(*LATE_COLUMNS)


def channel_quality(reports: DataFrame, channel: str = "sumber") -> DataFrame:
    """Per intake channel: rows, distinct reports, and the shares of its reports resent, late and kept by Silver.

    A report's copies are identical, so the flags are computed per row and
    collapsed per (report, channel) with fixed-width aggregates, which Spark
    hash-aggregates map-side; the second step has one group per channel and
    also combines map-side, so a channel holding most rows costs no more
    than a small one. Lateness uses the rule of ``late_reports`` and is
    left out for reports without a harvest year.
    """
    late = F.when(F.col("tahun").isNotNull(), F.col("reported_at") >= year_start(F.col("tahun") + 2))
    flags = reports.select("report_id", channel, late.alias("_late"), passes_silver(reports).alias("_silver"))
    per_report = flags.groupBy("report_id", channel).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_late").alias("_late"), F.max("_silver").alias("_silver")
    )

    def share(flag) -> F.Column:
        return F.avg(flag.cast("double")) * F.lit(100.0)

    return per_report.groupBy(channel).agg(
        F.sum("_copies").alias("jumlah_baris"),
        F.count(F.lit(1)).alias("jumlah_laporan"),
        share(F.col("_copies") > 1).alias("persen_dikirim_ulang"),
        share(F.col("_late")).alias("persen_terlambat"),
        share(F.col("_silver")).alias("persen_lolos_silver"),
    )


CURRENT_COLUMNS = ("plot_id", "tahun", "report_id", "komoditas", "luas_panen_ha", "produksi_ton", "reported_at")


def latest_per_key(df: DataFrame, keys=("plot_id", "tahun"), order=("reported_at", "report_id"),
                   values=("komoditas", "luas_panen_ha", "produksi_ton")) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    ``max`` over a struct compares its fields left to right, and Spark runs it
    as a partial aggregate, so no group is ever gathered into one task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *values)])


def current_plot_harvest(reports: DataFrame) -> DataFrame:
    """The latest report per (plot, harvest year); copies are identical, so they need no removal."""
    rows = reports.filter(F.col("tahun").isNotNull())
    return latest_per_key(rows).select(*CURRENT_COLUMNS)
