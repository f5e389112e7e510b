"""Steps the write jobs promise: counts, early failure, idempotence, one headed file per dataset."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from panenlake.plans import landing as landing_jobs
from panenlake.plans import silver
from panenlake.session import workspace
from panenlake.sources import landing
from panenlake.sources.tables import HARVEST_REPORTS, landing_lines, reports, table_path


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refine_long_counts_match_the_funnel(spark, sf01):
    result = silver.refine_long_job(spark, table_path(sf01, HARVEST_REPORTS), f"{_scratch()}/silver")
    funnel = silver.cleaning_funnel(spark, sf01).first()
    assert (result.rows_in, result.after_incomplete, result.after_positive) == (
        funnel.rows_in, funnel.after_incomplete, funnel.after_positive,
    )
    assert spark.read.parquet(result.path).count() == result.after_positive


def test_missing_input_fails_before_any_work(spark):
    dest = f"{_scratch()}/never"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        silver.refine_long_job(spark, "/nonexistent/harvest_reports.parquet", dest)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        silver.refine_wide_job(spark, "/nonexistent/district_panel.parquet", dest)
    assert not os.path.exists(dest)


def test_refine_rerun_replaces_output(spark, sf01):
    dest = f"{_scratch()}/silver"
    first = silver.refine_long_job(spark, table_path(sf01, HARVEST_REPORTS), dest)
    second = silver.refine_long_job(spark, table_path(sf01, HARVEST_REPORTS), dest)
    assert spark.read.parquet(dest).count() == first.after_positive == second.after_positive


def test_dedupe_is_idempotent(spark, sf01):
    once = silver.dedupe_reports(spark, sf01)
    assert once.distinct().count() == once.count()
    assert once.count() == reports(spark, sf01).distinct().count()


def test_merged_csv_is_one_headed_file_per_dataset(spark, sf01):
    table = landing_jobs.merge_csv_parts(spark, sf01)
    root = workspace(spark, "export/merged_csv").removeprefix("file:")
    expected = {}
    for r in table.collect():
        expected.setdefault(r.dataset.rsplit("/", 1)[1], []).append((r.line_number, r.line))
    for name, lines in expected.items():
        parts = glob.glob(os.path.join(root, f"name={name}", "part-*"))
        assert len(parts) == 1, name
        with open(parts[0], encoding="utf-8") as fh:
            written = fh.read().split("\n")
        if written and written[-1] == "":
            written = written[:-1]
        assert written == [line for _, line in sorted(lines)]
        assert written[0] == ",".join(landing.LONG_COLUMNS) or written[0] == ",".join(landing.WIDE_COLUMNS)


def test_quarantine_written_with_path_and_line(spark, sf01):
    out = landing_jobs.quarantine_landing_lines(spark, sf01)
    assert out.columns == ["file_path", "line_number", "line", "expected_fields", "found_fields"]
    assert out.count() == landing.quarantine(landing_lines(spark, sf01)).count()
