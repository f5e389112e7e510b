"""CSV and Parquet sinks: exact round trips, single-file output, partition pruning."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from datetime import datetime

from panenlake.sources import files
from panenlake.sources.tables import REPORT_SCHEMA, reports
from tests.conftest import plan_text


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up notes with commas, quotes, line breaks, outer spaces and non-ASCII letters.
    notes = ["", "a, b", 'kata "kutip"', "baris\nbaru", "  spasi  ", "ñandú é", None, "x" * 5000]
    rows = []
    for i, note in enumerate(notes):
        rows.append((
            i, 7, " Prov ", "Kab", 2020, None if i == 3 else "Padi", float("nan") if i == 1 else 1.5,
            float("inf") if i == 2 else 2.25, None, 80.0, -0.5, datetime(2021, 3, 4, 5, 6, 7, 123456), "entri_manual", note,
        ))
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    dest = f"{_scratch()}/csv"
    files.write_csv(df, dest)
    back = files.read_csv(spark, dest, REPORT_SCHEMA)
    assert sorted(map(_key, back.collect())) == sorted(map(_key, df.collect()))


def test_parquet_to_csv_round_trip_on_reports(spark, sf01):
    source = f"{sf01}/harvest_reports.parquet"
    back = files.parquet_to_csv(spark, source, f"{_scratch()}/csv")
    original = reports(spark, sf01)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_single_file_sink_writes_one_part(spark):
    dest = f"{_scratch()}/one"
    files.write_csv_single(spark.range(1000).repartition(5), dest)
    assert len(glob.glob(os.path.join(dest, "part-*.csv"))) == 1


def test_rewrite_replaces_earlier_output(spark):
    dest = f"{_scratch()}/again"
    files.write_parquet(spark.range(10), dest)
    files.write_parquet(spark.range(3), dest)
    assert spark.read.parquet(dest).count() == 3


def test_partitioned_write_prunes_folders(spark, sf01):
    dest = f"{_scratch()}/by_year"
    files.write_parquet(reports(spark, sf01).filter("tahun IS NOT NULL"), dest, partition_by=("tahun",))
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(dest, "tahun=*")))
    assert folders and all(f.startswith("tahun=") for f in folders)
    plan = plan_text(spark.read.parquet(dest).filter("tahun = 2020"))
    assert "PartitionFilters: [isnotnull(tahun" in plan and "= 2020)" in plan


def test_ingest_bronze_keeps_text_and_counts(spark):
    src = f"{_scratch()}/raw"
    # Made-up raw rows with a leading zero and spaces that typing would lose.
    df = spark.createDataFrame([("007", " 1.50 ", "a,b"), ("8", "2", "")], "kode string, nilai string, catatan string")
    files.write_csv(df.repartition(2), src)
    dest = f"{_scratch()}/bronze"
    assert files.ingest_bronze(spark, src, dest) == 2
    back = spark.read.parquet(dest)
    assert dict(back.dtypes) == {"kode": "string", "nilai": "string", "catatan": "string"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_merge_csv_files_one_header(spark):
    src, dest = f"{_scratch()}/parts", f"{_scratch()}/merged"
    files.write_csv(spark.range(50).selectExpr("CAST(id AS STRING) AS id").repartition(4), src)
    merged = files.merge_csv_files(spark, src, dest)
    parts = glob.glob(os.path.join(dest, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines.count("id") == 1 and len(lines) == 51
    assert merged.count() == 50
