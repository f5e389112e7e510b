"""Statistics per group: correlation, least squares, outliers, quantiles.

Group statistics are built from Spark's streaming-safe aggregates (``corr``,
``covar_pop``, ``var_pop``, ``avg``, ``stddev_samp``), which merge partial
results map-side and are numerically stable. Solving a least-squares fit
then needs only the few moments per group, so the solve is plain column
arithmetic on a table of one row per group.

The exact median is a distributed selection: approximate quantiles bracket
the middle of every group, and only values inside the bracket are ranked. No
group, however hot, is gathered or sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panenlake.functions.expressions import safe_ratio


def _nonzero_variance(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.var_pop(c) > 0)
    return cond


def pearson_by_group(df: DataFrame, group: str, target: str, features: dict[str, str]) -> DataFrame:
    """n and the Pearson correlation of ``target`` with each feature, per group.

    ``features`` maps output names to columns. A correlation is null when the
    group has fewer than two rows or either variance is 0.
    """
    n = F.count(F.lit(1))
    cols = [n.alias("n")]
    for out, c in features.items():
        # covar / sqrt(var * var) from the stable co-moment aggregates; try_divide
        # keeps a constant group null instead of failing the job.
        r = F.try_divide(F.covar_pop(target, c), F.sqrt(F.var_pop(target) * F.var_pop(c)))
        cols.append(F.when((n >= 2) & _nonzero_variance(target, c), r).alias(out))
    return df.groupBy(group).agg(*cols)


def _det3(m):
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


# A covariance matrix whose determinant is this small relative to the product
# of its diagonal is treated as singular: the fit is then not unique.
SINGULAR_TOLERANCE = 1e-12


def ols_by_group(df: DataFrame, group: str, target: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on three features with an intercept, per group.

    Slopes solve Cov(X) b = Cov(X, y) by Cramer's rule; the intercept is
    mean(y) - b . mean(X); r2 = b . Cov(X, y) / Var(y). Coefficients are null
    when the covariance matrix is singular or the group has too few rows.
    """
    if len(features) != 3:
        raise ValueError("ols_by_group fits exactly three features")
    x = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("_my"), F.var_pop(target).alias("_vy")]
    for i, a in enumerate(x):
        aggs.append(F.avg(a).alias(f"_m{i}"))
        aggs.append(F.covar_pop(a, target).alias(f"_cy{i}"))
        for j in range(i, 3):
            aggs.append(F.covar_pop(a, x[j]).alias(f"_c{i}{j}"))
    mom = df.groupBy(group).agg(*aggs)

    def c(i, j):
        i, j = min(i, j), max(i, j)
        return F.col(f"_c{i}{j}")

    cov = [[c(i, j) for j in range(3)] for i in range(3)]
    cy = [F.col(f"_cy{i}") for i in range(3)]
    det = _det3(cov)
    scale = F.abs(cov[0][0] * cov[1][1] * cov[2][2])
    unique = (F.col("n") > 3) & (F.abs(det) > F.lit(SINGULAR_TOLERANCE) * scale) & (scale > 0)
    slopes = []
    for k in range(3):
        mk = [[cy[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        slopes.append(F.when(unique, _det3(mk) / det))
    intercept = F.col("_my") - (slopes[0] * F.col("_m0") + slopes[1] * F.col("_m1") + slopes[2] * F.col("_m2"))
    explained = slopes[0] * cy[0] + slopes[1] * cy[1] + slopes[2] * cy[2]
    r2 = F.when(F.col("_vy") > 0, explained / F.col("_vy"))
    return mom.select(
        group, "n", intercept.alias("b0"), slopes[0].alias("b1"), slopes[1].alias("b2"), slopes[2].alias("b3"), r2.alias("r2")
    )


def zscore_outliers(df: DataFrame, group: str, value: str, key: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose ``value`` lies more than ``threshold`` sample deviations from the group mean.

    The per-group statistics are one row per group; joining them back lets
    AQE broadcast them when they are small and fall back to a skew-aware
    sort-merge join when they are not.
    """
    stats = df.groupBy(group).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
    z = F.when(F.col("_sd") != 0, (F.col(value) - F.col("_mean")) / F.col("_sd"))
    scored = df.select(key, group, value).join(stats, group).select(key, group, value, z.alias("z"))
    return scored.filter(F.abs(F.col("z")) > threshold)


def approx_quantiles(df: DataFrame, group: str, value: str, probs=(0.1, 0.5, 0.9), names=("q10", "q50", "q90"),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group, each a value of the group within n / accuracy ranks of exact."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, group: str, value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ distinct estimate per group (relative std. dev. ``rsd``)."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n_baris"), F.approx_count_distinct(value, rsd).alias(name))


# Approximate quantiles miss by one rank in this many; the median's bracket is twenty times as wide.
MEDIAN_ACCURACY = 10_000


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per group; the mean of the two middle values for an even count. Nulls don't count.

    One pass finds two values that surely enclose the middle. A second counts the
    rows below them and each distinct value in between, about one row in 500, and
    running totals of those counts point out the middle values. Both passes
    combine map-side.
    """
    rows, margin, v = df.select(group, value).where(F.col(value).isNotNull()), 10 / MEDIAN_ACCURACY, F.col(value)
    around = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], MEDIAN_ACCURACY)
    brackets = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), around.alias("_around"))
    lower = rows.join(brackets, group).where(v <= F.col("_around")[1])
    counts = lower.groupBy(group, "_n", F.when(v >= F.col("_around")[0], v).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(group).orderBy(F.col("_v").asc_nulls_first()))

    def at(rank):
        return F.min(F.when(F.col("_upto") >= rank, F.col("_v")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2
    return counts.withColumn("_upto", upto).groupBy(group).agg(middle.alias("median"))


def ratio_to_median(df: DataFrame, group: str, value: str, key: str, factor: float = 100.0,
                    typical: DataFrame | None = None) -> DataFrame:
    """Rows whose value is infinite or exceeds ``factor`` times their group's exact median; NaN is neither.

    The median is that of ``typical``, by default all rows. In a group without
    one, only infinite values are reported, with a null median and ratio.
    """
    med = exact_median(df if typical is None else typical, group, value).withColumnRenamed("median", "median_komoditas")
    joined = df.select(key, group, value).join(med, group, "left")
    v = F.col(value)
    flagged = joined.filter(~F.isnan(v) & ((v == float("inf")) | (v > F.col("median_komoditas") * F.lit(factor))))
    return flagged.select(key, group, value, "median_komoditas", safe_ratio(value, "median_komoditas").alias("rasio"))


def yield_trend(rows: DataFrame, by: Sequence[str] = ("provinsi_kanonik", "komoditas_kanonik"),
                year: str = "tahun") -> DataFrame:
    """Per group: the least-squares line of area-weighted yearly yield against the year.

    Each year's yield is sum(production) / sum(area) over the group's rows of
    that year, so large fields weigh more and a year with many reports counts
    once. The slope is in t/ha per year; ``persen_per_tahun`` puts it against
    the mean yearly yield. Slope and R-squared are null for a group seen in
    one year. Both aggregations are combinable, so a group holding a third of
    all rows is reduced map-side before either shuffle.
    """
    yearly = rows.filter(F.col(year).isNotNull()).groupBy(*by, year).agg(
        F.count(F.lit(1)).alias("n"),
        safe_ratio(F.sum("produksi_ton"), F.sum("luas_panen_ha")).alias("produktivitas"),
    ).filter(F.col("produktivitas").isNotNull())
    y, x = F.col("produktivitas"), F.col(year).cast("double")
    slope = F.regr_slope(y, x)
    return yearly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("jumlah_tahun"),
        F.sum("n").alias("jumlah_laporan"),
        F.min(year).alias("tahun_awal"),
        F.max(year).alias("tahun_akhir"),
        F.avg(y).alias("produktivitas_rata"),
        slope.alias("kenaikan_per_tahun"),
        safe_ratio(slope * F.lit(100.0), F.avg(y)).alias("persen_per_tahun"),
        F.regr_r2(y, x).alias("r2_tren"),
    )
