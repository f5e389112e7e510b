"""Group statistics against brute-force NumPy: exact median, least squares, correlation, z-scores."""

from __future__ import annotations

import numpy as np
import pytest

from panenlake.operators import stats


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    # A hot group with a third of the rows, an even and an odd group, ties and a single row.
    for g, n in (("hot", 3001), ("even", 1000), ("odd", 999), ("one", 1)):
        for v in rng.lognormal(1.0, 0.8, n):
            rows.append((g, float(v)))
    rows += [("ties", 2.0)] * 5 + [("ties", 1.0)] * 5
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_exact_median_matches_numpy(groups):
    df, rows = groups
    got = dict(stats.exact_median(df.repartition(5), "g", "v").collect())
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx(float(np.median(values)), rel=1e-12)


@pytest.mark.parametrize("n", [2, 3, 9_999, 30_000, 100_001])
def test_exact_median_of_large_groups_with_ties(spark, n):
    values = np.round(np.random.default_rng(n).lognormal(1.0, 0.8, n), 3)
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("a", None)], "g string, v double").repartition(7)
    assert stats.exact_median(df, "g", "v").first().median == pytest.approx(float(np.median(values)), rel=1e-12)


def test_infinite_yields_are_flagged_even_without_a_median(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, "Padi", 5.0), (2, "Padi", 5.0), (3, "Padi", inf), (4, "Padi", nan), (5, "Padi", 500.0), (6, "Sagu", inf), (7, "Sagu", nan)]
    df = spark.createDataFrame(rows, "report_id bigint, komoditas_kanonik string, produktivitas double")
    typical = df.filter("report_id < 3")
    out = stats.ratio_to_median(df, "komoditas_kanonik", "produktivitas", "report_id", 100.0, typical).orderBy("report_id").collect()
    assert [(r.report_id, r.median_komoditas, r.rasio) for r in out] == [(3, 5.0, inf), (6, None, None)]


def test_ratio_to_median_flags_only_extremes(spark):
    rows = [(i, "Padi", 5.0) for i in range(50)] + [(99, "Padi", 501.0), (100, "Padi", 499.0)]
    df = spark.createDataFrame(rows, "report_id bigint, komoditas_kanonik string, produktivitas double")
    out = stats.ratio_to_median(df, "komoditas_kanonik", "produktivitas", "report_id").collect()
    assert [(r.report_id, r.median_komoditas, r.rasio) for r in out] == [(99, 5.0, pytest.approx(100.2))]


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) * [400.0, 8.0, 1.5] + [2000.0, 80.0, 27.0]
    y = 1.5 + x @ [0.002, -0.05, 0.3] + rng.normal(scale=0.2, size=500)
    df = spark.createDataFrame([("a", float(yy), *map(float, xx)) for yy, xx in zip(y, x)], "g string, y double, x1 double, x2 double, x3 double")
    row = stats.ols_by_group(df, "g", "y", ["x1", "x2", "x3"]).first()
    design = np.column_stack([np.ones(500), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert [row.b0, row.b1, row.b2, row.b3] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
    resid = y - design @ coef
    assert row.r2 == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)


def test_ols_is_null_when_not_unique(spark):
    rows = [("a", float(i), float(i), 2.0 * i, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, y double, x1 double, x2 double, x3 double")
    row = stats.ols_by_group(df, "g", "y", ["x1", "x2", "x3"]).first()
    assert row.b1 is None and row.b0 is None


def test_correlation_null_for_constant_or_single(spark):
    rows = [("c", 1.0, 5.0), ("c", 2.0, 5.0), ("s", 1.0, 1.0), ("v", 1.0, 2.0), ("v", 2.0, 4.1), ("v", 3.0, 5.9)]
    df = spark.createDataFrame(rows, "g string, y double, x double")
    got = {r.g: r for r in stats.pearson_by_group(df, "g", "y", {"r": "x"}).collect()}
    assert got["c"].r is None and got["s"].r is None
    assert got["v"].r == pytest.approx(float(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]))


def test_zscore_against_numpy(groups):
    df, rows = groups
    keyed = df.selectExpr("monotonically_increasing_id() AS k", "g", "v").cache()
    got = {(r.g, r.v) for r in stats.zscore_outliers(keyed, "g", "v", "k", 3.0).collect()}
    expected = set()
    for g in {r[0] for r in rows}:
        values = np.array([v for k, v in rows if k == g])
        if len(values) < 2 or values.std(ddof=1) == 0:
            continue
        z = (values - values.mean()) / values.std(ddof=1)
        expected |= {(g, float(v)) for v, zz in zip(values, z) if abs(zz) > 3}
    assert got == expected


def test_approx_quantiles_within_rank_tolerance(groups):
    df, rows = groups
    got = {r.g: r for r in stats.approx_quantiles(df, "g", "v").collect()}
    for g in ("hot", "even", "odd"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        for p, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            q = getattr(got[g], name)
            rank = values.index(q) + 1
            assert abs(rank - p * n) <= 0.01 * n + 1
        assert got[g].q10 <= got[g].q50 <= got[g].q90


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(200000).selectExpr("CAST(id % 3 AS STRING) AS g", "id % 50000 AS plot")
    for r in stats.approx_distinct(df, "g", "plot", "plots").collect():
        exact = len({i % 50000 for i in range(200000) if str(i % 3) == r.g})
        assert abs(r.plots - exact) <= 0.05 * exact


def test_yield_trend_on_hand_built_years(spark):
    from panenlake.operators.stats import yield_trend

    cols = "provinsi_kanonik string, komoditas_kanonik string, tahun int, produksi_ton double, luas_panen_ha double"
    rows = [
        # Made-up rows. Padi's weighted yield is 4, 5, 6 t/ha in 2019-2021; 2020 has two
        # fields, 10 ha at 4 t/ha and 30 ha at 5.333 t/ha, which weigh to 5.
        ("A", "Padi", 2019, 40.0, 10.0),
        ("A", "Padi", 2020, 40.0, 10.0),
        ("A", "Padi", 2020, 160.0, 30.0),
        ("A", "Padi", 2021, 60.0, 10.0),
        # One year only: no trend.
        ("A", "Jagung", 2020, 30.0, 10.0),
        # A null year is left out.
        ("A", "Jagung", None, 99.0, 1.0),
    ]
    got = {r["komoditas_kanonik"]: r for r in yield_trend(spark.createDataFrame(rows, cols)).collect()}
    padi = got["Padi"]
    assert (padi["jumlah_tahun"], padi["jumlah_laporan"], padi["tahun_awal"], padi["tahun_akhir"]) == (3, 4, 2019, 2021)
    assert padi["produktivitas_rata"] == pytest.approx(5.0)
    assert padi["kenaikan_per_tahun"] == pytest.approx(1.0)
    assert padi["persen_per_tahun"] == pytest.approx(20.0)
    assert padi["r2_tren"] == pytest.approx(1.0)
    jagung = got["Jagung"]
    assert (jagung["jumlah_tahun"], jagung["jumlah_laporan"]) == (1, 1)
    assert jagung["kenaikan_per_tahun"] is None and jagung["r2_tren"] is None
