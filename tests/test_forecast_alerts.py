"""Forecast alerts on a stream that stops and starts again. Reports and forecasts are made up for these tests."""

from __future__ import annotations

from datetime import datetime, timezone

from panenlake.sources.tables import FORECAST_SCHEMA, REPORT_SCHEMA
from panenlake.streaming.forecasts import forecast_alerts
from panenlake.streaming.reports import StreamPaths


def at(year, month=6):
    return datetime(year, month, 1, tzinfo=timezone.utc)


def report(report_id, plot, year, made, arrived):
    return (report_id, plot, "Riau", "Kab. X", year, "Padi", 1.0, made, 1.0, 1.0, 1.0, arrived, "s", "")


def test_alerts_survive_a_restart(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    reports = [report(1, 7, 2018, 10.0, at(2018)), report(2, 7, 2019, 20.0, at(2019)), report(3, 7, 2020, 1000.0, at(2023)), report(4, 7, 2021, 5.0, at(2021, 9)),
               report(5, 8, 2021, 5.0, at(2021)), report(6, 7, None, 5.0, at(2021)), report(7, 7, 2017, nan, at(2017)), report(8, 7, 2017, 0.0, at(2017))]
    reports = spark.createDataFrame(reports + reports[:2], REPORT_SCHEMA)
    source, paths = str(tmp_path / "in"), StreamPaths(str(tmp_path / "out"), str(tmp_path / "progress"))

    def arrive(first, estimates, report_id=4):
        rows = [(first + i, report_id, e, at(2021), "ubinan") for i, e in enumerate(estimates)]
        spark.createDataFrame(rows, FORECAST_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def alerts():
        return sorted((r.forecast_id, r.arah, r.produksi_biasa, r.rasio) for r in forecast_alerts(spark, source, reports, paths).collect())

    arrive(100, [7.5, 7.4, 30.0, 30.1, 0.0, inf, nan, None])
    expected = [(101, "rendah", 15.0, 7.4 / 15), (103, "tinggi", 15.0, 30.1 / 15), (104, "rendah", 15.0, 0.0), (105, "tinggi", 15.0, inf)]
    assert alerts() == expected
    assert alerts() == expected
    arrive(200, [1.0])
    arrive(300, [1.0], report_id=5)  # no earlier report of this plot
    arrive(400, [1.0], report_id=6)  # no harvest year
    assert alerts() == expected + [(200, "rendah", 15.0, 1 / 15)]
