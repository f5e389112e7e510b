"""Gold layer: Silver rows scored with a prediction, and the reports built on it.

A prediction is either an issued forecast (``gold_from_forecasts``) or a
model's output. The error columns, metrics and summaries below only need
``produksi_ton`` and ``prediction``, so they serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.functions.expressions import (
    ACCURATE,
    ACCURATE_CUT,
    LESS_ACCURATE,
    VERY_ACCURATE,
    VERY_ACCURATE_CUT,
    absolute_error,
    accuracy_band,
    days_between,
    error_fraction,
    is_finite,
    percentage_error,
    safe_ratio,
    with_label,
)

GOLD_COLUMNS = (
    "report_id", "provinsi", "tahun", "komoditas", "luas_panen_ha", "produksi_ton",
    "prediction", "akurasi_prediksi", "persentase_error",
)


def with_error_columns(scored: DataFrame, actual: str = "produksi_ton", predicted: str = "prediction") -> DataFrame:
    """Add ``persentase_error`` and ``akurasi_prediksi``, both from the same signed error fraction."""
    return scored.withColumn("akurasi_prediksi", accuracy_band(actual, predicted)).withColumn(
        "persentase_error", percentage_error(actual, predicted)
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per report: the latest issued, ties by the larger forecast_id.

    ``max`` of a struct orders by its fields in turn; the estimate rides along
    and never decides. Spark runs it as a partial aggregate.
    """
    best = F.max(F.struct("issued_at", "forecast_id", "estimate_ton", "metode")).alias("_f")
    return forecasts.groupBy("report_id").agg(best).select(
        "report_id", F.col("_f.estimate_ton").alias("prediction"), F.col("_f.metode").alias("metode")
    )


def gold_from_forecasts(silver: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Silver rows joined to their latest forecast, with error and accuracy band.

    Rows without a forecast are left out; repeated Silver rows stay repeated.
    Both sides are keyed by report_id, which no report repeats more than a
    few times, so the sort-merge join on it stays balanced.
    """
    latest = latest_forecasts(forecasts).select("report_id", "prediction")
    scored = silver.select(*GOLD_COLUMNS[:6]).join(latest, "report_id")
    return with_error_columns(scored).select(*GOLD_COLUMNS)


# Averages that are rounded are taken in decimal, so the half-up rounding sees
# the exact mean of the stored values rather than a sum that depends on the
# order rows were added in.
_EXACT_MEAN = "decimal(38,12)"


def rounded_mean(col: str, scale: int = 2):
    """Mean of the non-null values rounded half up to ``scale`` decimals.

    A group holding an infinity or NaN keeps IEEE arithmetic, so those propagate.
    """
    c = F.col(col)
    as_decimal = F.when(is_finite(c), c).try_cast(_EXACT_MEAN)
    # A value too large for the decimal also falls back to double arithmetic.
    special = F.count_if(c.isNotNull() & (~is_finite(c) | as_decimal.isNull())) > 0
    exact = F.round(F.avg(as_decimal), scale).cast("double")
    return F.when(special, F.round(F.avg(c), scale)).otherwise(exact)


def _summary(gold: DataFrame, by: str, distinct_of: str, distinct_name: str) -> DataFrame:
    agg = gold.groupBy(by).agg(
        F.count(F.lit(1)).alias("jumlah_record"),
        F.countDistinct(distinct_of).alias(distinct_name),
        rounded_mean("produksi_ton").alias("avg_produksi_aktual"),
        rounded_mean("prediction").alias("avg_produksi_prediksi"),
        rounded_mean("persentase_error").alias("avg_error_persen"),
        F.sum("luas_panen_ha").alias("total_luas_panen"),
    )
    return agg.orderBy(F.col("avg_produksi_aktual").desc())


def province_summary(gold: DataFrame) -> DataFrame:
    """Per province as stored: records, commodity kinds, rounded means, total area."""
    return _summary(gold, "provinsi", "komoditas", "jenis_komoditas")


def commodity_summary(gold: DataFrame) -> DataFrame:
    """Per commodity as stored: records, provinces, rounded means, total area."""
    return _summary(gold, "komoditas", "provinsi", "jumlah_provinsi")


def accuracy_distribution(gold: DataFrame) -> DataFrame:
    """Rows per accuracy band and their percentage of all rows, rounded half up to 2 decimals.

    The total is a scalar subquery over the grouped result, for which Spark
    reuses the grouping's shuffle instead of scanning Gold a second time.
    """
    counts = gold.groupBy("akurasi_prediksi").agg(F.count(F.lit(1)).alias("jumlah_prediksi"))
    total = counts.agg(F.sum("jumlah_prediksi")).scalar()
    share = F.col("jumlah_prediksi").cast("double") * F.lit(100.0) / total
    return counts.select("akurasi_prediksi", "jumlah_prediksi", F.round(share, 2).alias("persentase"))


def finite_pairs(scored: DataFrame, actual: str = "produksi_ton", predicted: str = "prediction") -> DataFrame:
    return scored.filter(is_finite(actual) & is_finite(predicted))


def rmse(actual: str = "produksi_ton", predicted: str = "prediction"):
    """Root mean squared error, as an aggregate column."""
    e = F.col(predicted) - F.col(actual)
    return F.sqrt(F.avg(e * e))


def mae(actual: str = "produksi_ton", predicted: str = "prediction"):
    """Mean absolute error, as an aggregate column."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual)))


def r2(actual: str = "produksi_ton", predicted: str = "prediction"):
    """1 - mean squared error / population variance of the actual values; can be negative, null for a constant actual."""
    e = F.col(predicted) - F.col(actual)
    var = F.var_pop(actual)
    return F.when(var > 0, F.lit(1.0) - F.avg(e * e) / var)


def regression_metrics(actual: str = "produksi_ton", predicted: str = "prediction"):
    """n, RMSE, MAE and R-squared as aggregate columns, for one pass over finite pairs."""
    return [
        F.count(F.lit(1)).alias("n"),
        rmse(actual, predicted).alias("rmse"),
        mae(actual, predicted).alias("mae"),
        r2(actual, predicted).alias("r2"),
    ]


def model_metrics(scored: DataFrame, actual: str = "produksi_ton", predicted: str = "prediction") -> DataFrame:
    return finite_pairs(scored, actual, predicted).agg(*regression_metrics(actual, predicted))


def actual_vs_predicted(gold: DataFrame, by: str = "tahun") -> DataFrame:
    """Per period: rows, total actual, total predicted and predicted minus actual."""
    agg = finite_pairs(gold).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("produksi_ton").alias("total_aktual"), F.sum("prediction").alias("total_prediksi")
    )
    return agg.withColumn("selisih", F.col("total_prediksi") - F.col("total_aktual"))


def accuracy_trend(gold: DataFrame, by: str = "tahun") -> DataFrame:
    """Per period: RMSE, MAE and the mean of the non-null percentage errors."""
    metrics = regression_metrics()[:3]
    return finite_pairs(gold).groupBy(by).agg(*metrics, F.avg("persentase_error").alias("mean_error_persen"))


def accurate_share(gold: DataFrame) -> DataFrame:
    """Percentage of rows banded Akurat or Sangat Akurat; null for an empty input."""
    n = F.count(F.lit(1))
    good = F.count_if(F.col("akurasi_prediksi").isin(ACCURATE, VERY_ACCURATE))
    return gold.agg(n.alias("n"), good.alias("n_akurat")).select(
        "n", "n_akurat", safe_ratio(F.col("n_akurat") * F.lit(100.0), "n").alias("persen_akurat")
    )


def accuracy_band_by_province(gold: DataFrame) -> DataFrame:
    """Row counts per accuracy band for each province, as one row per province."""
    band = F.col("akurasi_prediksi")
    return gold.groupBy("provinsi").agg(
        F.count_if(band == VERY_ACCURATE).alias("sangat_akurat"),
        F.count_if(band == ACCURATE).alias("akurat"),
        F.count_if(band == LESS_ACCURATE).alias("kurang_akurat"),
        F.count(F.lit(1)).alias("total"),
    )


def forecast_pairs(silver_one_per_report: DataFrame, forecasts: DataFrame, keep=(), forecast_keep=()) -> DataFrame:
    """Every forecast with its report's production, for finite estimates and positive finite production.

    ``keep`` names report columns and ``forecast_keep`` forecast columns to carry along.
    """
    reports = silver_one_per_report.select("report_id", "produksi_ton", *keep)
    pairs = forecasts.select("report_id", "metode", "estimate_ton", *forecast_keep).join(reports, "report_id")
    return pairs.filter(is_finite("estimate_ton") & is_finite("produksi_ton") & (F.col("produksi_ton") > 0))


def forecast_accuracy_by_method(pairs: DataFrame) -> DataFrame:
    """Per method: pairs, MAE, MAPE and the percentage of pairs within 20% of production."""
    err = absolute_error("produksi_ton", "estimate_ton")
    frac = error_fraction("produksi_ton", "estimate_ton")
    return pairs.groupBy("metode").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        (F.avg(frac) * F.lit(100.0)).alias("mape"),
        (F.avg(F.when(frac < 0.2, 1.0).otherwise(0.0)) * F.lit(100.0)).alias("persen_dalam_20"),
    )


def forecast_bias(pairs: DataFrame, by=("provinsi_kanonik", "metode")) -> DataFrame:
    """Signed forecast error per group: mean (estimate - production) / production in percent, and the over-forecast share.

    A positive bias means forecasts run above what was harvested.
    """
    signed = (F.col("estimate_ton") - F.col("produksi_ton")) / F.col("produksi_ton") * F.lit(100.0)
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(signed).alias("bias_persen"),
        (F.avg(F.when(F.col("estimate_ton") > F.col("produksi_ton"), 1.0).otherwise(0.0)) * F.lit(100.0)).alias("persen_lebih"),
    )


# Lead-time bands of a forecast, in days from its issue to the report's
# arrival: the lower bounds of every band after the first, which starts at 0.
LEAD_EDGES_DAYS = (60, 90, 120, 150)
ALL_BANDS = "semua"


def lead_band_labels(edges=LEAD_EDGES_DAYS) -> list[str]:
    """Labels of the bands that ``edges`` cut: '< a hari', 'a-b hari', ..., '>= z hari'."""
    bounds = list(edges)
    middle = [f"{lo}-{hi} hari" for lo, hi in zip(bounds, bounds[1:])]
    return [f"< {bounds[0]} hari", *middle, f">= {bounds[-1]} hari"]


def lead_band_index(days, edges=LEAD_EDGES_DAYS):
    """The number of edges at or below ``days``: 0 for the first band; null for a null lead."""
    c = F.col(days) if isinstance(days, str) else days
    index = F.lit(0)
    for edge in edges:
        index = index + (c >= F.lit(float(edge))).cast("int")
    return index


def forecast_lead_time(pairs: DataFrame, edges=LEAD_EDGES_DAYS, issued: str = "issued_at",
                       arrived: str = "reported_at") -> DataFrame:
    """Per method and lead-time band, and per method over all bands: lead days and forecast accuracy.

    ``pairs`` are forecasts beside their report's production, with the issue
    time of the forecast and the arrival time of the report; a reissued
    forecast counts on its own, with its own lead. The all-bands row of a
    method has ``pita_lead`` 'semua' and a null ``urutan_pita``. The rollup
    aggregates map-side into a handful of groups, so the shuffle is tiny
    however large one method or band is.
    """
    frac = error_fraction("produksi_ton", "estimate_ton")
    signed = (F.col("estimate_ton") - F.col("produksi_ton")) / F.col("produksi_ton") * F.lit(100.0)
    banded = pairs.withColumn("lead_hari", days_between(issued, arrived)).withColumn(
        "urutan_pita", lead_band_index("lead_hari", edges)
    )
    rolled = banded.rollup("metode", "urutan_pita").agg(
        F.grouping("metode").alias("_all_methods"),
        F.grouping("urutan_pita").alias("_all_bands"),
        F.count(F.lit(1)).alias("n"),
        F.avg("lead_hari").alias("rata_lead_hari"),
        F.min("lead_hari").alias("min_lead_hari"),
        F.max("lead_hari").alias("maks_lead_hari"),
        (F.avg(frac) * F.lit(100.0)).alias("mape"),
        (F.avg(F.when(frac < VERY_ACCURATE_CUT, 1.0).otherwise(0.0)) * F.lit(100.0)).alias("persen_dalam_10"),
        (F.avg(F.when(frac < ACCURATE_CUT, 1.0).otherwise(0.0)) * F.lit(100.0)).alias("persen_dalam_20"),
        F.avg(signed).alias("bias_persen"),
    )
    band = F.when(F.col("_all_bands") == 1, F.lit(ALL_BANDS))
    for index, label in enumerate(lead_band_labels(edges)):
        band = band.when(F.col("urutan_pita") == index, F.lit(label))
    return rolled.filter(F.col("_all_methods") == 0).select(
        "metode", band.alias("pita_lead"), "urutan_pita", "n", "rata_lead_hari", "min_lead_hari", "maks_lead_hari",
        "mape", "persen_dalam_10", "persen_dalam_20", "bias_persen",
    )


def forecast_coverage(reports: DataFrame, forecasts: DataFrame, by=("provinsi_kanonik", "tahun")) -> DataFrame:
    """Per group: reports, how many have an issued forecast, and the share of those forecast more than once.

    ``reports`` holds one row per report. Forecasts are counted per report
    first; that aggregate and the one-row-per-report input are both
    partitioned on report_id, so the left join adds no shuffle, and the final
    grouping is combined map-side.
    """
    per_report = forecasts.groupBy("report_id").agg(F.count(F.lit(1)).alias("_forecasts"))
    joined = reports.select("report_id", *by).join(per_report, "report_id", "left")
    n = F.col("_forecasts")
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("jumlah_laporan"),
        F.count(n).alias("jumlah_diprakirakan"),
        (F.avg(n.isNotNull().cast("double")) * F.lit(100.0)).alias("persen_diprakirakan"),
        (F.avg(F.when(n.isNotNull(), (n >= 2).cast("double"))) * F.lit(100.0)).alias("persen_diperbarui"),
    )


def approx_median_error_by_method(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per method: exact pair count and an approximate median absolute percentage error."""
    ape = absolute_error("estimate_ton", "produksi_ton") * F.lit(100.0) / F.col("produksi_ton")
    return pairs.groupBy("metode").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(ape, 0.5, accuracy).alias("median_ape")
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Reports forecast more than once: first and last estimate by issue time and the change in percent."""
    order = ("issued_at", "forecast_id", "estimate_ton")
    agg = forecasts.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("jumlah_forecast"),
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
    )
    first, last = F.col("_first.estimate_ton"), F.col("_last.estimate_ton")
    change = safe_ratio((last - first) * F.lit(100.0), first)
    return agg.filter(F.col("jumlah_forecast") >= 2).select(
        "report_id", "jumlah_forecast", first.alias("estimate_awal"), last.alias("estimate_akhir"), change.alias("perubahan_persen")
    )


def summary_report(gold: DataFrame) -> DataFrame:
    """The province, commodity and accuracy summaries under one another, each row labelled with its summary."""
    parts = [
        ("Summary per Provinsi", province_summary(gold), {"nama": "provinsi", "jumlah": "jumlah_record", "jumlah_jenis": "jenis_komoditas"}),
        ("Summary per Komoditas", commodity_summary(gold), {"nama": "komoditas", "jumlah": "jumlah_record", "jumlah_jenis": "jumlah_provinsi"}),
        ("Akurasi Model", accuracy_distribution(gold), {"nama": "akurasi_prediksi", "jumlah": "jumlah_prediksi"}),
    ]
    values = ["nama", "jumlah", "jumlah_jenis", "avg_produksi_aktual", "avg_produksi_prediksi", "avg_error_persen", "total_luas_panen", "persentase"]
    report = None
    for place, (label, summary, names) in enumerate(parts):
        own = summary.select(F.lit(place).alias("_place"), with_label(label), *[F.col(c).alias(n) for n, c in names.items()],
                             *[c for c in values if c in summary.columns])
        report = own if report is None else report.unionByName(own, allowMissingColumns=True)
    return report.orderBy("_place", F.desc("avg_produksi_aktual"), "nama").select("kategori", *values)
