"""Streaming queries over tables stored as folders of several files. Reports and forecasts are made up for these tests."""

from __future__ import annotations

import pytest

from panenlake.plans import streams
from panenlake.sources.tables import FORECAST_SCHEMA, REPORT_SCHEMA
from tests.test_forecast_alerts import at, report


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    data = str(tmp_path_factory.mktemp("lake"))
    reports = [report(1, 7, 2018, 10.0, at(2018)), report(2, 7, 2019, 20.0, at(2019)), report(3, 7, 2020, 30.0, at(2023))]
    for rows, schema, table in ((reports, REPORT_SCHEMA, "harvest_reports"), ([(100, 2, 1.0, at(2021), "ubinan")], FORECAST_SCHEMA, "harvest_forecasts")):
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{data}/{table}.parquet")
    return data


@pytest.mark.parametrize("query, column, expected", [
    ("forecast_anomaly_alerts", "forecast_id", [100]),
    ("stream_late_report_alerts", "report_id", [3]),
    ("stream_monthly_production", "total_produksi", [10.0, 20.0, 30.0]),
    ("stream_reports_to_silver", "report_id", [1, 2, 3]),
    ("upsert_plot_harvest", "tahun", [2018, 2019, 2020]),
    ("weekly_report_counts", "jumlah_baris", [1, 1, 1]),
])
def test_a_table_stored_as_a_folder_is_read_whole(spark, folders, query, column, expected):
    assert sorted(row[column] for row in getattr(streams, query)(spark, folders).collect()) == expected
