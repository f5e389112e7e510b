"""How a season's expected production builds up, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panenlake.functions.expressions import safe_ratio

MONTHS = 24
_MICROS_PER_DAY = 86_400_000_000
_SEASON = ("komoditas_kanonik", "tahun")


def _first_month_after(moment: str) -> Column:
    """The first month of a season's outlook that begins after ``moment``, in UTC: 1 for February of the harvest year."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.greatest(F.year(day) * 12 + F.month(day) - F.col("tahun") * 12, F.lit(1))


def season_outlook(reports: DataFrame, forecasts: DataFrame) -> DataFrame:
    """What is known of each commodity's season at the start of 24 months, from February of the harvest year on.

    A report counts from the month after it arrives. Until then its latest
    forecast stands in for it. Each forecast is repeated for the months in which
    it is the latest one, 24 at most, and totalled before the shuffle.
    ``reports`` has one row per report.
    """
    reports = reports.select("report_id", *_SEASON, "produksi_ton", _first_month_after("reported_at").alias("_reported"))
    issued = forecasts.join(reports, "report_id").withColumn("_issued", _first_month_after("issued_at"))
    following = F.lead("_issued").over(Window.partitionBy("report_id").orderBy("issued_at", "forecast_id"))
    until = F.least(following, F.col("_reported"), F.lit(MONTHS + 1)) - 1
    standing = issued.withColumn("_until", until).where("_until >= _issued")
    standing = standing.select(*_SEASON, "estimate_ton", F.explode(F.sequence("_issued", "_until")).alias("_month"))
    expected = standing.groupBy(*_SEASON, "_month").agg(F.count("*").alias("jumlah_perkiraan"), F.sum("estimate_ton").alias("perkiraan_ton"))

    arrived = reports.groupBy(*_SEASON, F.col("_reported").alias("_month")).agg(F.sum("produksi_ton").alias("_arrived"))
    seasons = arrived.groupBy(*_SEASON).agg(F.sum("_arrived").alias("akhir_ton"))
    months = seasons.withColumn("_month", F.explode(F.sequence(F.lit(1), F.lit(MONTHS))))
    rows = months.join(arrived, [*_SEASON, "_month"], "left").join(expected, [*_SEASON, "_month"], "left")
    sofar = F.sum("_arrived").over(Window.partitionBy(*_SEASON).orderBy("_month"))
    rows = rows.withColumns({
        "tanggal": F.add_months(F.make_date("tahun", F.lit(1), F.lit(1)), F.col("_month")),
        "terlapor_ton": F.coalesce(sofar, F.lit(0.0)),
        "jumlah_perkiraan": F.coalesce("jumlah_perkiraan", F.lit(0)).cast("bigint"),
        "perkiraan_ton": F.coalesce("perkiraan_ton", F.lit(0.0)),
    })
    covered = safe_ratio((F.col("terlapor_ton") + F.col("perkiraan_ton")) * 100, "akhir_ton")
    return rows.select(*_SEASON, "tanggal", "terlapor_ton", "jumlah_perkiraan", "perkiraan_ton", "akhir_ton", covered.alias("persen_tercakup"))
