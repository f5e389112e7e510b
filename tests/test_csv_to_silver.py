"""CSV files to Silver: nothing may change on the way. The reports are made up for these tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from panenlake.operators.cleaning import refine_long
from panenlake.plans.silver import csv_to_silver_job, read_silver_csv
from panenlake.sources import files
from panenlake.sources.tables import REPORT_SCHEMA

TEXTS = ["", " ", "a,b", 'say "hi"', '"', '""', "two\nlines", "two\r\nlines", "a\rb", "\n", "tab\there", " outer ", "back\\slash", "\\", '\\"', "null", "NaN", "é字😀", "﻿mark",
         "'", "#", "x" * 5000, ",", ",,", "NULL", " ", "a\\nb", "-", "1,5", '","']
AT = datetime(2021, 3, 4, 5, 6, 7, 123456, tzinfo=timezone.utc)


def reports():
    rows = [(i, 1, "Riau", "Kab. X", 2020, "Padi", 0.1 + i / 3, 1e-7 * (i + 1), 5e-324, 1.7976931348623157e308, -27.5, AT, "s", text) for i, text in enumerate(TEXTS)]
    full = list(rows[0])
    for column, value in ((2, None), (13, None), (4, None), (7, float("nan")), (7, float("inf")), (6, 0.0), (10, None), (2, ""), (5, " padi ")):
        changed = list(full)
        changed[0], changed[column] = 100 + len(rows), value
        rows.append(tuple(changed))
    return rows + rows[:2]


@pytest.mark.parametrize("parts", [1, 5])
def test_silver_is_that_of_the_table(spark, tmp_path, parts):
    table = spark.createDataFrame(reports(), REPORT_SCHEMA)
    source, bronze, dest = (str(tmp_path / name) for name in ("csv", "bronze", "silver"))
    files.write_csv(table.repartition(parts), source, file_rows=7)
    for _ in range(2):
        counts = csv_to_silver_job(spark, source, bronze, dest)
        found = read_silver_csv(spark, dest)
        expected = refine_long(table)
        assert found.dtypes == expected.dtypes
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        assert (counts.rows_in, counts.after_positive) == (table.count(), expected.count())
    assert spark.read.parquet(bronze).where("catatan = ''").count() == table.where("catatan = ''").count()


def test_missing_files_fail_before_any_work(spark, tmp_path):
    with pytest.raises(AnalysisException):
        csv_to_silver_job(spark, str(tmp_path / "none"), str(tmp_path / "bronze"), str(tmp_path / "silver"))
    assert not (tmp_path / "bronze").exists()
