"""Reports in any order of arrival, tables whose columns changed, and CSV lines of unusual form.

The rows and lines are made up or altered for these tests.
"""

from __future__ import annotations

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panenlake.operators import cleaning
from panenlake.operators import reports as report_ops
from panenlake.plans import profiles
from panenlake.session import lasting_workspace
from panenlake.sources.landing import land_long, split_fields
from panenlake.sources.tables import REPORT_SCHEMA, reports
from panenlake.streaming import reports as streams


def test_streams_lose_nothing_when_reports_arrive_out_of_order(spark, sf01, tmp_path):
    rows = reports(spark, sf01).limit(3000).collect()
    future = rows[5].asDict() | {"report_id": -1, "reported_at": datetime(2090, 1, 1)}
    parts = [[tuple(future[c] for c in REPORT_SCHEMA.names), rows[10]], rows[2000:], rows[1000:2000], rows[:1000] + [rows[2500]]]
    source, everything = str(tmp_path / "in"), [r for part in parts for r in part]
    paths = {name: streams.StreamPaths(str(tmp_path / name), str(tmp_path / f"{name}-progress")) for name in ("silver", "alerts", "rows", "ids", "months")}
    for i, part in enumerate(parts):  # each part arrives after the last was processed
        spark.createDataFrame(part, REPORT_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={i}")
        silver = streams.reports_to_silver(spark, source, paths["silver"], "*.parquet")
    once = cleaning.one_per_report(spark.createDataFrame(everything, REPORT_SCHEMA))
    expected = cleaning.refine_long(once)
    assert sorted(r.report_id for r in silver.collect()) == sorted(r.report_id for r in expected.collect())
    alerts = streams.late_report_alerts(spark, source, paths["alerts"], "*.parquet")
    assert sorted(alerts.collect()) == sorted(report_ops.late_reports(once).select(*alerts.columns).collect())
    weeks = streams.weekly_counts(spark, source, paths["rows"], paths["ids"], "*.parquet").agg(F.sum("jumlah_baris"), F.sum("jumlah_laporan")).first()
    assert tuple(weeks) == (len(everything), once.count())


def test_progress_is_kept_by_source_and_outlives_an_application(spark):
    one, other = (lasting_workspace(spark, "stream/x", s) for s in ("/data/a", "/data/b"))
    assert one == lasting_workspace(spark, "stream/x", "/data/a/") != other


def test_changed_columns_are_reported(spark, sf01, tmp_path):
    changed = reports(spark, sf01).limit(50).drop("curah_hujan_mm").withColumn("baru", F.lit(1)).withColumn("produksi_ton", F.col("produksi_ton").cast("string"))
    changed.write.parquet(str(tmp_path / "harvest_reports.parquet"))
    names = [r.name for r in profiles.schema_report(spark, str(tmp_path)).collect()]
    assert "baru" in names and "curah_hujan_mm" not in names
    observed = {r.check: r.observed for r in profiles.validate_dataset(spark, str(tmp_path)).collect()}
    assert observed["required_columns"] == 1
    assert "curah_hujan_mm" not in [r.feature for r in profiles.resolve_features(spark, str(tmp_path)).collect()]
    with pytest.raises(ValueError, match="curah_hujan_mm"):
        reports(spark, str(tmp_path))


def test_fields_split_as_the_csv_module_splits_them(spark):
    draw = random.Random(5)
    lines = ["", ",", 'a,b,"c,d', '"a,b",c', '"a""b",,', ",".join('"x"' for _ in range(20_000))]
    lines += [",".join(draw.choice(["", "a", " b ", '"c,d"', '"e""f"', '"g"']) for _ in range(draw.randrange(1, 8))) for _ in range(300)]
    found = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select("i", F.size(split_fields(F.col("line"))).alias("n"))
    expected = {i: len(next(csv.reader([x]), [""])) if x else 1 for i, x in enumerate(lines)}
    assert {r.i: r.n for r in found.collect()} == expected


def test_numbers_with_a_type_suffix_are_text(spark):
    header = "provinsi,tahun,komoditas,luas_panen_ha,produksi_ton,curah_hujan_mm,kelembapan_pct,suhu_celsius"
    rows = [("b/harvest_x/part-0.csv", 1, header), ("b/harvest_x/part-0.csv", 2, "Aceh,2020,Padi,1.5d,2f,3.5,NaN, 4 ")]
    row = land_long(spark.createDataFrame(rows, "file_path string, line_number long, line string")).first()
    assert (row.luas_panen_ha, row.produksi_ton, row.curah_hujan_mm, row.suhu_celsius) == (None, None, 3.5, 4.0)
