"""Per-plot yield spread, forecast lead-time bands and coverage, and channel quality on small hand-built rows, checked by brute force."""

from __future__ import annotations

import re
import statistics
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row

from panenlake.operators import gold as gold_ops
from panenlake.operators import plots
from panenlake.plans import gold, regional
from tests.conftest import plan_text

REPORT_COLUMNS = "report_id long, plot_id long, tahun int, provinsi string, kabupaten_kota string, komoditas string, produktivitas double"

# Made-up reports: plot 1 has two reports in 2019, a steady 2020 and a 2021
# entered in kilograms; plot 2 ties its best and worst years; plot 3 reports once;
# the district of plot 1 is spelled three ways.
REPORTS = [
    (1, 1, 2019, " jawa  barat", "Kota Bima", "padi", 4.0),
    (2, 1, 2019, "Jawa Barat", "KOTA  bima", "Padi", 6.0),
    (3, 1, 2020, "Jawa Barat", "Bima (Kota)", "Padi", 5.0),
    (4, 1, 2021, "Jawa Barat", "Kota Bima", "Padi", 5000.0),
    (5, 2, 2018, "Bali", "Kab. Gianyar", "Jagung", 5.0),
    (6, 2, 2020, "Bali", "Gianyar", "Jagung", 5.0),
    (7, 2, 2019, "Bali", "Gianyar", "Jagung", 7.5),
    (8, 3, 2017, "Aceh", "Kab. Pidie", "Kedelai", 2.5),
]


def brute_force_stability(rows, swing_ratio=plots.SWING_RATIO):
    by_plot: dict[int, dict[int, list[float]]] = {}
    for _, plot, year, _, _, _, y in rows:
        by_plot.setdefault(plot, {}).setdefault(year, []).append(y)
    out = {}
    for plot, years in by_plot.items():
        yearly = {year: sum(v) / len(v) for year, v in years.items()}
        lo = min(yearly.values())
        hi = max(yearly.values())
        mean = sum(yearly.values()) / len(yearly)
        sd = statistics.stdev(yearly.values()) if len(yearly) > 1 else None
        out[plot] = {
            "jumlah_tahun": len(yearly),
            "jumlah_laporan": sum(len(v) for v in years.values()),
            "produktivitas_min": lo,
            "tahun_min": min(y for y, v in yearly.items() if v == lo),
            "produktivitas_maks": hi,
            "tahun_maks": min(y for y, v in yearly.items() if v == hi),
            "produktivitas_rata": mean,
            "simpangan_baku": sd,
            "koefisien_variasi": None if sd is None else sd / mean,
            "rasio_maks_min": hi / lo,
            "ayunan_tak_wajar": hi / lo >= swing_ratio,
        }
    return out


def test_plot_stability_matches_brute_force(spark):
    df = spark.createDataFrame(REPORTS, REPORT_COLUMNS)
    got = {r["plot_id"]: r.asDict() for r in plots.plot_yield_stability(df).collect()}
    want = brute_force_stability(REPORTS)
    assert set(got) == set(want)
    for plot, expected in want.items():
        for key, value in expected.items():
            if isinstance(value, float):
                assert got[plot][key] == pytest.approx(value), (plot, key)
            else:
                assert got[plot][key] == value, (plot, key)


def test_plot_stability_names_and_flags(spark):
    df = spark.createDataFrame(REPORTS, REPORT_COLUMNS)
    got = {r["plot_id"]: r for r in plots.plot_yield_stability(df).collect()}
    assert (got[1]["nama_kabupaten"], got[1]["jenis_kabupaten"]) == ("Bima", "kota")
    assert (got[1]["provinsi_kanonik"], got[1]["komoditas_kanonik"]) == ("Jawa Barat", "Padi")
    assert (got[2]["nama_kabupaten"], got[2]["jenis_kabupaten"]) == ("Gianyar", "kabupaten")
    assert got[1]["ayunan_tak_wajar"] and not got[2]["ayunan_tak_wajar"] and not got[3]["ayunan_tak_wajar"]
    assert got[3]["simpangan_baku"] is None and got[3]["rasio_maks_min"] == 1.0


def test_plot_stability_swing_ratio_is_a_parameter(spark):
    df = spark.createDataFrame(REPORTS, REPORT_COLUMNS)
    flagged = {r["plot_id"] for r in plots.plot_yield_stability(df, swing_ratio=1.6).filter("ayunan_tak_wajar").collect()}
    assert flagged == {1}
    flagged = {r["plot_id"] for r in plots.plot_yield_stability(df, swing_ratio=1.5).filter("ayunan_tak_wajar").collect()}
    assert flagged == {1, 2}


def test_plot_stability_job_shuffles_once(spark, sf01):
    text = plan_text(regional.plot_yield_stability(spark, sf01))
    exchanges = re.findall(r"^\(\d+\) Exchange", text, flags=re.MULTILINE)
    assert len(exchanges) == 1


T0 = datetime(2023, 1, 1, tzinfo=timezone.utc)


def _pair(report_id, metode, lead_days, estimate=110.0, actual=100.0):
    issued = None if lead_days is None else T0
    arrived = T0 + timedelta(days=lead_days or 0)
    return Row(report_id=report_id, metode=metode, estimate_ton=estimate, issued_at=issued,
               produksi_ton=actual, reported_at=arrived)


def test_lead_band_labels():
    assert gold_ops.lead_band_labels((60, 90)) == ["< 60 hari", "60-90 hari", ">= 90 hari"]
    assert gold_ops.lead_band_labels() == ["< 60 hari", "60-90 hari", "90-120 hari", "120-150 hari", ">= 150 hari"]


def test_lead_time_bands_edges_and_rollup(spark):
    pairs = spark.createDataFrame([
        _pair(1, "ubinan", 59.5, estimate=105.0),
        _pair(2, "ubinan", 60, estimate=115.0),
        _pair(3, "ubinan", 150, estimate=80.0),
        _pair(4, "ubinan", 200, estimate=130.0),
        _pair(5, "model_regresi", 90, estimate=100.0),
        _pair(6, "model_regresi", None, estimate=150.0),
    ], "report_id long, metode string, estimate_ton double, issued_at timestamp, produksi_ton double, reported_at timestamp")
    rows = {(r["metode"], r["pita_lead"]): r for r in gold_ops.forecast_lead_time(pairs).collect()}
    assert set(rows) == {
        ("ubinan", "< 60 hari"), ("ubinan", "60-90 hari"), ("ubinan", ">= 150 hari"), ("ubinan", "semua"),
        ("model_regresi", "90-120 hari"), ("model_regresi", None), ("model_regresi", "semua"),
    }
    assert rows[("ubinan", "60-90 hari")]["urutan_pita"] == 1
    assert rows[("ubinan", ">= 150 hari")]["n"] == 2
    assert rows[("ubinan", "semua")]["urutan_pita"] is None
    everything = rows[("ubinan", "semua")]
    assert everything["n"] == 4
    assert everything["rata_lead_hari"] == pytest.approx((59.5 + 60 + 150 + 200) / 4)
    assert everything["persen_dalam_10"] == pytest.approx(25.0)
    assert everything["persen_dalam_20"] == pytest.approx(50.0)
    assert everything["mape"] == pytest.approx((5 + 15 + 20 + 30) / 4)
    assert everything["bias_persen"] == pytest.approx((5 + 15 - 20 + 30) / 4)
    assert rows[("model_regresi", None)]["rata_lead_hari"] is None
    assert rows[("model_regresi", "semua")]["n"] == 2


def test_lead_time_counts_every_forecast_once(spark, sf01):
    out = gold.forecast_lead_time(spark, sf01)
    totals = {r["metode"]: r["n"] for r in out.filter("pita_lead = 'semua'").collect()}
    banded = {}
    for r in out.filter("pita_lead <> 'semua' OR pita_lead IS NULL").collect():
        banded[r["metode"]] = banded.get(r["metode"], 0) + r["n"]
    assert totals == banded
    assert totals == {r["metode"]: r["n"] for r in gold.forecast_accuracy_by_method(spark, sf01).collect()}


def _channel_report(report_id, channel, tahun=2020, arrived=datetime(2021, 3, 1, tzinfo=timezone.utc),
                    area=10.0, production=50.0):
    return (report_id, 10, "Prov", "Kab", tahun, "Padi", area, production, 2000.0, 80.0, 27.0, arrived, channel, "")


def test_channel_quality_on_odd_rows(spark):
    from panenlake.operators.reports import channel_quality
    from panenlake.sources.tables import REPORT_SCHEMA

    first_late = datetime(2022, 1, 1, tzinfo=timezone.utc)
    rows = [
        _channel_report(1, "aplikasi_lapangan"),
        _channel_report(1, "aplikasi_lapangan"),
        _channel_report(1, "aplikasi_lapangan"),
        _channel_report(2, "aplikasi_lapangan", arrived=first_late),
        _channel_report(3, "aplikasi_lapangan", arrived=first_late - timedelta(microseconds=1)),
        _channel_report(4, "aplikasi_lapangan", tahun=None),
        _channel_report(5, "unggah_dinas", production=float("nan")),
        _channel_report(6, "unggah_dinas", area=0.0),
        _channel_report(7, None),
    ]
    got = {r["sumber"]: r for r in channel_quality(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()}
    app = got["aplikasi_lapangan"]
    assert (app["jumlah_baris"], app["jumlah_laporan"]) == (6, 4)
    assert app["persen_dikirim_ulang"] == pytest.approx(25.0)
    # Report 4 has no harvest year, so lateness is judged on the other three.
    assert app["persen_terlambat"] == pytest.approx(100.0 / 3)
    # Report 4's null year fails the completeness rule.
    assert app["persen_lolos_silver"] == pytest.approx(75.0)
    dinas = got["unggah_dinas"]
    assert (dinas["jumlah_laporan"], dinas["persen_lolos_silver"], dinas["persen_terlambat"]) == (2, 0.0, 0.0)
    assert got[None]["jumlah_laporan"] == 1 and got[None]["persen_lolos_silver"] == 0.0


def test_forecast_coverage_counts_reports_not_forecasts(spark):
    reports = spark.createDataFrame(
        [(1, "Bali", 2020), (2, "Bali", 2020), (3, "Bali", 2020), (4, "Aceh", 2021)],
        "report_id long, provinsi_kanonik string, tahun int",
    )
    # Report 1 is forecast twice, report 2 once, report 3 never; report 9 is
    # not among the reports and must not count.
    forecasts = spark.createDataFrame(
        [(10, 1, 5.0), (11, 1, 6.0), (12, 2, 7.0), (13, 9, 1.0)],
        "forecast_id long, report_id long, estimate_ton double",
    )
    got = {(r["provinsi_kanonik"], r["tahun"]): r for r in gold_ops.forecast_coverage(reports, forecasts).collect()}
    bali = got[("Bali", 2020)]
    assert (bali["jumlah_laporan"], bali["jumlah_diprakirakan"]) == (3, 2)
    assert bali["persen_diprakirakan"] == pytest.approx(200.0 / 3)
    assert bali["persen_diperbarui"] == pytest.approx(50.0)
    aceh = got[("Aceh", 2021)]
    assert (aceh["jumlah_laporan"], aceh["jumlah_diprakirakan"], aceh["persen_diprakirakan"]) == (1, 0, 0.0)
    assert aceh["persen_diperbarui"] is None
