"""Per-plot yield history: how far a plot's yield moves between harvest years.

A plot keeps one district and one commodity, so its yearly yields should
stay within a small factor of each other. A plot whose best year yields many
times its worst has reports that cannot all be right, such as production
entered in kilograms or a wrong area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.functions.expressions import safe_ratio
from panenlake.functions.text import canonical_text, district_name, district_type

# Ratio of the best to the worst yearly mean yield at or above which a plot's
# swing is taken as implausible. Seasons vary by well under 3x; a unit slip
# moves a year by about 1000x.
SWING_RATIO = 10.0


def yearly_plot_yields(reports: DataFrame, plot: str = "plot_id", year: str = "tahun",
                       yield_col: str = "produktivitas") -> DataFrame:
    """One row per plot and year: report count, mean yield and the plot's names in canonical form.

    The name columns take the smallest canonical value, so a single report
    that spells the district or commodity differently cannot split a plot.
    """
    return reports.groupBy(plot, year).agg(
        F.count(F.lit(1)).alias("n_laporan"),
        F.avg(yield_col).alias("produktivitas"),
        F.min(canonical_text("provinsi")).alias("provinsi_kanonik"),
        F.min(district_name("kabupaten_kota")).alias("nama_kabupaten"),
        F.min(district_type("kabupaten_kota")).alias("jenis_kabupaten"),
        F.min(canonical_text("komoditas")).alias("komoditas_kanonik"),
    )


def plot_yield_stability(reports: DataFrame, swing_ratio: float = SWING_RATIO, plot: str = "plot_id",
                         year: str = "tahun", yield_col: str = "produktivitas") -> DataFrame:
    """Per plot: years reported, the lowest and highest yearly mean yield and their years, spread and swing flag.

    ``reports`` holds one row per report with a finite positive yield. Each
    year's yield is the mean over the plot's reports of that year, so several
    reports in one year count once. The spread is the sample standard
    deviation of the yearly yields and its ratio to their mean; both are null
    for a plot seen in one year. Ties between years go to the earlier year.
    """
    yearly = yearly_plot_yields(reports, plot, year, yield_col)
    y = F.col("produktivitas")
    lowest = F.min(F.struct(y.alias("v"), F.col(year).alias("t")))
    highest = F.max(F.struct(y.alias("v"), (-F.col(year)).alias("t")))
    per_plot = yearly.groupBy(plot).agg(
        F.count(F.lit(1)).alias("jumlah_tahun"),
        F.sum("n_laporan").alias("jumlah_laporan"),
        F.min(year).alias("tahun_awal"),
        F.max(year).alias("tahun_akhir"),
        lowest.alias("_low"),
        highest.alias("_high"),
        F.avg(y).alias("produktivitas_rata"),
        F.stddev_samp(y).alias("simpangan_baku"),
        F.min("provinsi_kanonik").alias("provinsi_kanonik"),
        F.min("nama_kabupaten").alias("nama_kabupaten"),
        F.min("jenis_kabupaten").alias("jenis_kabupaten"),
        F.min("komoditas_kanonik").alias("komoditas_kanonik"),
    )
    ratio = safe_ratio(F.col("_high.v"), F.col("_low.v"))
    return per_plot.select(
        plot,
        "provinsi_kanonik",
        "nama_kabupaten",
        "jenis_kabupaten",
        "komoditas_kanonik",
        "jumlah_tahun",
        "jumlah_laporan",
        "tahun_awal",
        "tahun_akhir",
        F.col("_low.v").alias("produktivitas_min"),
        F.col("_low.t").alias("tahun_min"),
        F.col("_high.v").alias("produktivitas_maks"),
        (-F.col("_high.t")).alias("tahun_maks"),
        "produktivitas_rata",
        "simpangan_baku",
        safe_ratio(F.col("simpangan_baku"), F.col("produktivitas_rata")).alias("koefisien_variasi"),
        ratio.alias("rasio_maks_min"),
        (ratio >= F.lit(swing_ratio)).alias("ayunan_tak_wajar"),
    )
