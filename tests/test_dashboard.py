"""Season outlook, star schema, estimates and landed district files on small rows made up for these tests, and on the lake."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from panenlake.operators import seasons, star
from panenlake.plans import dashboard, landing, production
from panenlake.sources.tables import PANEL_COLUMNS


def test_a_forecast_stands_in_until_its_report_arrives(spark):
    reports = spark.createDataFrame(
        [(1, "Padi", 2020, 10.0, datetime(2020, 4, 1)), (2, "Padi", 2020, 30.0, datetime(2020, 1, 5)), (3, "Padi", 2020, 60.0, datetime(2023, 1, 1))],
        "report_id long, komoditas_kanonik string, tahun int, produksi_ton double, reported_at timestamp")
    forecasts = spark.createDataFrame(
        [(1, 1, 8.0, datetime(2020, 2, 10)), (2, 1, 9.0, datetime(2020, 3, 31)), (3, 2, 99.0, datetime(2020, 1, 1)), (5, 3, 7.0, datetime(2021, 1, 1)), (4, 3, 5.0, datetime(2021, 1, 1))],
        "forecast_id long, report_id long, estimate_ton double, issued_at timestamp")
    rows = {r.tanggal: tuple(r)[3:7] for r in seasons.season_outlook(reports, forecasts).collect()}
    assert len(rows) == 24 and min(rows) == date(2020, 2, 1) and max(rows) == date(2022, 1, 1)
    assert [rows[date(2020, m, 1)] for m in (2, 3, 4, 5)] == [(30.0, 0, 0.0, 100.0), (30.0, 1, 8.0, 100.0), (30.0, 1, 9.0, 100.0), (40.0, 0, 0.0, 100.0)]
    assert rows[date(2021, 1, 1)] == (40.0, 0, 0.0, 100.0) and rows[date(2021, 2, 1)] == rows[date(2022, 1, 1)] == (40.0, 1, 7.0, 100.0)


def test_regions_keep_their_id_and_spellings_share_one(spark):
    names = [("Jawa Barat", "Kota Bogor"), ("JAWA  barat ", " kota  bogor "), ("Jawa Barat", "Bogor (Kota)"), ("Jawa Barat", "Bogor"), ("Jawa Barat", None), (None, "Bogor")]
    rows = star.with_region(spark.createDataFrame(names, "provinsi string, kabupaten_kota string")).collect()
    ids = [r.wilayah_id for r in rows]
    assert ids[0] == ids[1] == ids[2] and len(set(ids)) == 4 and None not in ids
    assert rows[4].kabupaten_kota is None and rows[4].jenis is None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_fact_has_its_region_and_commodity(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    for _ in range(2):
        folders = dashboard.star_schema_job(spark, data, str(tmp_path))
    stored = {name: spark.read.parquet(path) for name, path in folders.items()}
    for dim, key in (("dim_wilayah", "wilayah_id"), ("dim_komoditas", "komoditas_id")):
        assert stored[dim].count() == stored[dim].select(key).distinct().count() > 0
        for fact in ("fakta_panen", "fakta_prediksi", "fakta_padi"):
            assert stored[fact].join(stored[dim], key, "left_anti").isEmpty()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_landed_district_rows_reach_silver(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = []
    for r in landing.land_wide_csv(spark, data).collect():
        whole = all(r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c])) for c in PANEL_COLUMNS)
        if whole and r.luas_panen_2023 and r.produksi_padi_2023 / r.luas_panen_2023 > 0:
            expected.append((r.file_path, r.line_number, *(r[c] for c in PANEL_COLUMNS), r.produksi_padi_2023 / r.luas_panen_2023))
    found = landing.landing_to_silver_wide(spark, data)
    assert found.columns == ["file_path", "line_number", *PANEL_COLUMNS, "produktivitas"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_estimates_of_missing_production(spark, sf01):
    rows = production.estimate_missing_production(spark, sf01).collect()
    assert len({r.report_id for r in rows}) == len(rows)
    known = [r for r in rows if r.estimasi_ton is not None]
    assert all(0 <= r.batas_bawah <= r.estimasi_ton <= r.batas_atas < math.inf for r in known)
    tests = [r for r in known if r.uji]
    assert 0.7 <= sum(r.batas_bawah <= r.produksi_ton <= r.batas_atas for r in tests) / len(tests) <= 0.9
    assert sum(r.batas_atas - r.batas_bawah < r.estimasi_ton / 2 for r in known) >= len(known) / 2
    for r in rows:
        usable = r.luas_panen_ha is not None and 0 < r.luas_panen_ha < math.inf and r.komoditas_kanonik is not None
        assert (r.estimasi_ton is not None) == usable and (r.uji or r.produksi_ton is None or math.isnan(r.produksi_ton))
