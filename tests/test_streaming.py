"""Streaming jobs fed by report files arriving over time, checked against the same rules run in batch.

The arriving files are slices of the sf0.01 reports written by the test, in
table order, with resent copies landing in later files than their originals.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panenlake.operators import cleaning, reports as report_ops
from panenlake.plans import streams as plans
from panenlake.sources.tables import REPORT_SCHEMA, reports
from panenlake.streaming import reports as streams
from tests.conftest import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(spark, rows, folder: str, index: int) -> None:
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival={index:03d}")


@pytest.fixture(scope="module")
def arrivals(spark, sf01):
    """Reports in table order, cut into four slices."""
    rows = reports(spark, sf01).collect()
    size = len(rows) // 4 + 1
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _feed(spark, arrivals, upto: int, folder: str) -> None:
    for i, rows in enumerate(arrivals[:upto]):
        _land(spark, rows, folder, i)



def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_stream_restarts_without_loss_or_repeats(spark, sf01, arrivals):
    src, out = _scratch(), _scratch()
    paths = streams.StreamPaths(f"{out}/silver", f"{out}/ckpt")
    _feed(spark, arrivals, 2, src)
    first = streams.reports_to_silver(spark, src, paths, "*.parquet")
    # Stop, more files arrive, restart on the same checkpoint.
    for i in range(2, len(arrivals)):
        _land(spark, arrivals[i], src, i)
    final = streams.reports_to_silver(spark, src, paths, "*.parquet")
    again = streams.reports_to_silver(spark, src, paths, "*.parquet")
    expected = cleaning.refine_long(cleaning.one_per_report(reports(spark, sf01)))
    assert first.count() < final.count()
    assert_same_rows(_rows(final), _rows(expected.select(*final.columns)))
    assert final.groupBy("report_id").count().filter("count > 1").count() == 0
    assert again.count() == final.count()


def test_late_alerts_once_per_report(spark, sf01, arrivals):
    src, out = _scratch(), _scratch()
    paths = streams.StreamPaths(f"{out}/alerts", f"{out}/ckpt")
    _feed(spark, arrivals, 3, src)
    streams.late_report_alerts(spark, src, paths, "*.parquet")
    _land(spark, arrivals[3], src, 3)
    got = streams.late_report_alerts(spark, src, paths, "*.parquet")
    expected = report_ops.late_reports(reports(spark, sf01))
    assert_same_rows(_rows(got), _rows(expected.select(*got.columns)))


def test_weekly_counts_restart(spark, sf01, arrivals):
    src, out = _scratch(), _scratch()
    rows_paths = streams.StreamPaths(f"{out}/rows", f"{out}/ckpt_rows")
    report_paths = streams.StreamPaths(f"{out}/reports", f"{out}/ckpt_reports")
    _feed(spark, arrivals, 2, src)
    streams.weekly_counts(spark, src, rows_paths, report_paths, "*.parquet")
    for i in range(2, len(arrivals)):
        _land(spark, arrivals[i], src, i)
    got = streams.weekly_counts(spark, src, rows_paths, report_paths, "*.parquet")
    src_df = reports(spark, sf01)
    expected = src_df.groupBy(F.date_trunc("week", "reported_at").alias("minggu"), "sumber").agg(
        F.count(F.lit(1)).alias("jumlah_baris"), F.countDistinct("report_id").alias("jumlah_laporan")
    )
    assert_same_rows(_rows(got), _rows(expected))


def test_monthly_production_restart(spark, sf01, arrivals):
    src, out = _scratch(), _scratch()
    paths = streams.StreamPaths(f"{out}/monthly", f"{out}/ckpt")
    _feed(spark, arrivals, 1, src)
    streams.monthly_production(spark, src, paths, "*.parquet")
    for i in range(1, len(arrivals)):
        _land(spark, arrivals[i], src, i)
    got = streams.monthly_production(spark, src, paths, "*.parquet")
    silver = cleaning.refine_long(cleaning.one_per_report(reports(spark, sf01)))
    from panenlake.functions.expressions import is_finite
    from panenlake.functions.text import canonical_text

    expected = silver.filter(is_finite("produksi_ton")).groupBy(
        canonical_text("provinsi").alias("provinsi_kanonik"), F.to_date(F.date_trunc("month", "reported_at")).alias("bulan")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("produksi_ton").alias("total_produksi"))
    got_rows = {(r.provinsi_kanonik, r.bulan): (r.n, r.total_produksi) for r in got.collect()}
    exp_rows = {(r.provinsi_kanonik, r.bulan): (r.n, r.total_produksi) for r in expected.collect()}
    assert set(got_rows) == set(exp_rows)
    for k, (n, total) in exp_rows.items():
        assert got_rows[k][0] == n and got_rows[k][1] == pytest.approx(total)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_upsert_equals_latest_report_whatever_the_batches(spark, sf01, arrivals, files_per_batch):
    src, out = _scratch(), _scratch()
    _feed(spark, arrivals, 2, src)
    streams.upsert_plots(spark, src, f"{out}/plots", f"{out}/ckpt", "*.parquet", files_per_batch)
    for i in range(2, len(arrivals)):
        _land(spark, arrivals[i], src, i)
    got = streams.upsert_plots(spark, src, f"{out}/plots", f"{out}/ckpt", "*.parquet", files_per_batch)
    expected = report_ops.current_plot_harvest(reports(spark, sf01))
    assert_same_rows(_rows(got), _rows(expected.select(*got.columns)))


def test_a_replaced_file_is_read_again_and_an_added_one_resumes(spark, arrivals):
    src, root = f"{_scratch()}/a b", _scratch()

    def put(rows, name):
        os.makedirs(src, exist_ok=True)
        pq.write_table(spark.createDataFrame(rows, REPORT_SCHEMA).toArrow(), f"{src}/{name}")

    def run():
        folder = streams.progress_folder(spark, root, src, "*.parquet")
        paths = streams.StreamPaths(f"{folder}/output", f"{folder}/progress")
        return folder, {r.report_id for r in streams.store_new(
            streams.report_stream(spark, src, "*.parquet"), paths, lambda r: r.select("report_id", "reported_at")).collect()}

    ids = [{r.report_id for r in rows} for rows in arrivals]
    put(arrivals[0], "one.parquet")
    first = run()
    put(arrivals[1], "two.parquet")
    assert first == (f"{root}/0", ids[0]) and run() == (f"{root}/0", ids[0] | ids[1])
    put(arrivals[2], "one.parquet")
    assert run() == run() == (f"{root}/1", ids[2] | ids[1])


def test_registered_streams_see_a_replaced_table(spark, sf01):
    data = _scratch()
    for source in (sf01.replace("sf0.01", "sf0.001"), sf01):
        with open(f"{source}/harvest_reports.parquet", "rb") as old, open(f"{data}/harvest_reports.parquet", "wb") as new:
            new.write(old.read())
        alerts = plans.stream_late_report_alerts(spark, data)
        expected = report_ops.late_reports(reports(spark, source))
        assert {r.report_id for r in alerts.collect()} == {r.report_id for r in expected.collect()}
