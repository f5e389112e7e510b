"""Boundary cases of the cleaning rules, error bands, name canonicalisation and keyed buckets.

All rows here are small made-up inputs built by the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panenlake.functions.expressions import accuracy_band, hash_bucket, percentage_error
from panenlake.functions.text import canonical_text, district_name, district_type
from panenlake.operators import cleaning, quality
from panenlake.sources.tables import REPORT_SCHEMA

INF = float("inf")
NAN = float("nan")


def _report(area, production, report_id=1):
    return (report_id, 10, "Prov", "Kab", 2020, "Padi", area, production, 2000.0, 80.0, 27.0, None, "aplikasi_lapangan", "")


@pytest.fixture(scope="module")
def reports(spark):
    from datetime import datetime

    cases = [
        (10.0, 50.0), (10.0, 49.9), (10.0, 30.0), (10.0, 29.9), (0.0, 10.0), (10.0, 0.0),
        (10.0, -5.0), (-10.0, -50.0), (None, 10.0), (10.0, NAN), (10.0, INF),
    ]
    rows = []
    for i, (a, p) in enumerate(cases):
        r = list(_report(a, p, i))
        r[11] = datetime(2021, 1, 1)
        rows.append(tuple(r))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_cleaning_bands_and_drops(reports):
    out = {r.report_id: r for r in cleaning.refine_long(reports).collect()}
    assert out[0].kategori_produktivitas == "Tinggi"
    assert out[1].kategori_produktivitas == "Sedang"
    assert out[2].kategori_produktivitas == "Sedang"
    assert out[3].kategori_produktivitas == "Rendah"
    for dropped in (4, 5, 6, 8, 9):
        assert dropped not in out
    assert out[7].kategori_produktivitas == "Tinggi" and out[7].produktivitas == 5.0
    assert out[10].kategori_produktivitas == "Tinggi" and math.isinf(out[10].produktivitas)


def test_cleaning_counts_add_up(reports):
    row = cleaning.cleaning_counts(reports).first()
    assert row.rows_in == 11
    assert row.after_incomplete == 9
    assert row.after_positive == cleaning.refine_long(reports).count() == 6
    assert row.dropped_incomplete + row.dropped_positive + row.after_positive == row.rows_in


@pytest.mark.parametrize(
    "actual, predicted, error, band",
    [
        (100.0, 100.0, 0.0, "Sangat Akurat"),
        (100.0, 109.0, 9.0, "Sangat Akurat"),
        (100.0, 110.0, 10.0, "Akurat"),
        (100.0, 81.0, 19.0, "Akurat"),
        (100.0, 120.0, 20.0, "Kurang Akurat"),
        (0.0, 5.0, None, "Kurang Akurat"),
        (100.0, None, None, "Kurang Akurat"),
        (-100.0, 100.0, -200.0, "Sangat Akurat"),
    ],
)
def test_error_and_band(spark, actual, predicted, error, band):
    df = spark.createDataFrame([(actual, predicted)], "a double, p double")
    row = df.select(percentage_error("a", "p").alias("e"), accuracy_band("a", "p").alias("b")).first()
    if error is None:
        assert row.e is None
    else:
        assert row.e == pytest.approx(error)
    assert row.b == band


def test_canonical_text_laws(spark):
    # Made-up spellings of one province name.
    values = ["  teluk   PERMAI ", "Teluk Permai", "TELUK\tpermai", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(canonical_text("v").alias("c"))
    twice = once.select(canonical_text("c").alias("c"))
    got = [r.c for r in once.collect()]
    assert got[:3] == ["Teluk Permai"] * 3
    assert got[3] is None
    assert [r.c for r in twice.collect()] == got


def test_district_names_share_name_and_type(spark):
    df = spark.createDataFrame([("KOTA RILA",), ("Kota Rila",), ("Rila (Kota)",), ("Kab. Rila",), ("rila",)], "v string")
    rows = df.select(district_name("v").alias("n"), district_type("v").alias("t")).collect()
    assert {r.n for r in rows} == {"Rila"}
    assert [r.t for r in rows] == ["kota", "kota", "kota", "kabupaten", "kabupaten"]


def test_hash_bucket_is_partitioning_independent(spark):
    df = spark.range(-5000, 5000).withColumnRenamed("id", "k")
    one = df.coalesce(1).select("k", hash_bucket("k", 48271).alias("b"))
    many = df.repartition(7).select("k", hash_bucket("k", 48271).alias("b"))
    assert sorted(one.collect()) == sorted(many.collect())
    buckets = [r.b for r in one.collect()]
    assert min(buckets) >= 0 and max(buckets) < 100
    share = sum(1 for b in buckets if b < 80) / len(buckets)
    assert 0.75 < share < 0.85


def test_hash_bucket_matches_integer_formula(spark):
    m = 2147483647
    keys = [0, 1, 42, -7, 10**11 + 3, -(10**12)]
    got = dict(spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", hash_bucket("k", 16807).alias("b")).collect())
    for k in keys:
        h = ((k % m) * 16807 + 42) % m
        assert got[k] == (h * h % m) % 100


def test_resolve_features_rules():
    cols = ["a", "B", "target"]
    assert quality.resolve_features(cols, ["x", "B", "a"], "target") == ["B", "a"]
    with pytest.raises(ValueError):
        quality.resolve_features(cols, ["b", "x"], "target")
    with pytest.raises(ValueError):
        quality.resolve_features(cols, ["a"], "missing")


def test_select_columns_removes_repeats(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert cleaning.select_columns(df, ["a", "b", "a"]).columns == ["a", "b"]


def test_describe_orders_nan_above_infinity(spark):
    df = spark.createDataFrame([(1.0,), (INF,), (NAN,), (None,)], "x double")
    row = quality.describe_columns(df, ["x"]).first()
    assert row["count"] == 3
    assert math.isnan(row["max"]) and row["min"] == 1.0
    assert math.isnan(row["mean"])


def test_null_profile_counts_nan_apart(spark):
    df = spark.createDataFrame([(NAN, ""), (None, None), (1.0, "x")], "x double, s string")
    rows = {r.column_name: r for r in quality.null_profile(df).collect()}
    assert (rows["x"].nulls, rows["x"].nans) == (1, 1)
    assert (rows["s"].nulls, rows["s"].nans) == (1, 0)
    assert rows["x"].rows == 3


def test_validate_dataset_on_missing_columns(spark):
    df = spark.createDataFrame([("a", None)], "provinsi string, tahun int")
    rows = {r.check: r for r in quality.validate_dataset(df, 1, ["provinsi", "tahun", "komoditas"], ["tahun"], ["provinsi", "tahun"]).collect()}
    assert rows["required_columns"].observed == 1 and not rows["required_columns"].passed
    assert rows["critical_nulls"].observed == 1
    assert rows["numeric_types"].passed and rows["row_count"].passed


def test_empty_gold_summaries(spark):
    from panenlake.operators import gold

    empty = spark.createDataFrame(
        [], "report_id bigint, provinsi string, tahun int, komoditas string, luas_panen_ha double, produksi_ton double, "
        "prediction double, akurasi_prediksi string, persentase_error double"
    )
    assert gold.province_summary(empty).count() == 0
    assert gold.accuracy_distribution(empty).count() == 0
    share = gold.accurate_share(empty).first()
    assert share.n == 0 and share.persen_akurat is None
    assert gold.model_metrics(empty).first().r2 is None


def test_null_group_key_forms_its_own_group(spark):
    from panenlake.operators import reports

    df = spark.createDataFrame([(None, 1.0, 2.0, 2.0), ("A", 1.0, 4.0, 4.0)], "provinsi string, luas_panen_ha double, produksi_ton double, produktivitas double")
    rows = {r.provinsi: r for r in reports.productivity_by_region(df).collect()}
    assert rows[None].n == 1 and rows["A"].produktivitas == 4.0


def test_top_bottom_ties_break_by_name(spark):
    from panenlake.operators import reports

    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "kabupaten_kota string, produktivitas double")
    rows = reports.top_bottom(df, "kabupaten_kota", "produktivitas", 2).collect()
    ranked = {(r.rank_group, r.peringkat): r.kabupaten_kota for r in rows}
    assert ranked == {("top", 1): "c", ("top", 2): "a", ("bottom", 1): "a", ("bottom", 2): "b"}


def test_accuracy_band_with_nan_fraction(spark):
    df = spark.createDataFrame([(INF, 5.0)], "a double, p double")
    assert df.select(accuracy_band("a", "p").alias("b")).first().b == "Kurang Akurat"


def test_productivity_is_null_for_zero_area(spark):
    df = spark.createDataFrame([(0.0, 5.0), (-0.0, 5.0)], "luas_panen_ha double, produksi_ton double")
    assert [r.p for r in cleaning.with_productivity(df, name="p").select("p").collect()] == [None, None]
    assert cleaning.keep_positive(cleaning.with_productivity(df)).count() == 0
    assert df.filter(F.lit(True)).count() == 2


def test_round_measures_half_up(spark):
    df = spark.createDataFrame([(2.675, 1.005, -0.125)], "a double, b double, c double")
    row = cleaning.round_measures(df, ["a", "b", "c"]).first()
    assert (row.a, row.b, row.c) == (2.68, 1.01, -0.13)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Jakarta"])
def test_week_and_month_are_utc_in_any_session_zone(spark, zone):
    from datetime import date, datetime, timezone

    from panenlake.functions.expressions import utc_month_start, utc_week_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-03-31 23:30:00 UTC' AS ts UNION ALL SELECT TIMESTAMP '1969-12-31 12:00:00 UTC'")
        rows = df.select(F.unix_micros(utc_week_start("ts")).alias("w"), utc_month_start("ts").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    monday = datetime(2024, 3, 25, tzinfo=timezone.utc).timestamp() * 1_000_000
    assert rows[0].w == monday and rows[0].m == date(2024, 3, 1)
    assert rows[1].w == datetime(1969, 12, 29, tzinfo=timezone.utc).timestamp() * 1_000_000
    assert rows[1].m == date(1969, 12, 1)
