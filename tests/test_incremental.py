"""Refreshing Silver file by file, against a full run. The landed lines are made up for these tests."""

from __future__ import annotations

import glob
import os

from panenlake.operators import cleaning
from panenlake.plans import incremental
from panenlake.sources import landing
from panenlake.sources.tables import LANDING_SCHEMA

GOOD = ["Riau,2020,Padi,2,10,2000,80,27", "Jambi,2021,Kopi,4,3.5,1800,75,26", '"Riau",2022,"Ubi, Kayu",1,20,2100,82,27', "Riau,2020,Padi,,10,2000,80,27", "", "too,few"]


def lines(spark, found: dict[str, list[str]]):
    rows = [(f"bronze/pertanian/harvest_a/{name}.csv", i + 1, line) for name, own in found.items() for i, line in enumerate([landing.LONG_HEADER, *own])]
    return spark.createDataFrame(rows, LANDING_SCHEMA).repartition(3)


def by_file(root):
    return {os.path.basename(folder): sorted((f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(f"{root}/silver/file_path=*")}


def test_only_changed_files_are_redone(spark, tmp_path):
    root = str(tmp_path)
    first = {"part-0": GOOD, "part-1": GOOD[:1], "part-2": GOOD[1:3], "part-3": []}
    second = first | {"part-1": GOOD[:3], "part-2": [], "part-4": GOOD[::-1], "part-5": []}
    incremental.refresh_landed(spark, lines(spark, first), root)
    kept = by_file(root)
    status = {r.file_path[-10:-4]: (r.status, r.jumlah_silver, r.total_produksi) for r in incremental.refresh_landed(spark, lines(spark, second), root).collect()}
    assert status == {"part-0": ("tetap", 3, 33.5), "part-1": ("berubah", 3, 33.5), "part-2": ("berubah", 0, 0.0), "part-3": ("tetap", 0, 0.0),
                      "part-4": ("baru", 3, 33.5), "part-5": ("baru", 0, 0.0)}
    now = by_file(root)
    assert [name[-10:-4] for name in sorted(kept) if kept[name] == now[name]] == ["part-0", "part-3"]

    whole = cleaning.refine_long(landing.land_long(lines(spark, second)))
    silver = incremental.stored_rows(spark, root, incremental.SILVER)
    assert silver.columns == whole.columns and sorted(silver.collect()) == sorted(whole.collect())
    aside = incremental.stored_rows(spark, root, incremental.QUARANTINE)
    assert sorted(aside.collect()) == sorted(landing.quarantine(lines(spark, second)).collect())
    totals = {r.provinsi: (r.n, r.total_produksi) for r in spark.read.parquet(f"{root}/province_totals").collect()}
    assert totals == {"Riau": (6, 90.0), "Jambi": (3, 10.5)}

    again = incremental.refresh_landed(spark, lines(spark, second), root)
    assert {r.status for r in again.collect()} == {"tetap"} and by_file(root) == now
