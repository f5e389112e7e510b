"""Gold published as one CSV file. Its rows are made up for these tests."""

from __future__ import annotations

import pytest

from panenlake.plans import catalog
from panenlake.sources import files


@pytest.mark.parametrize("name, divided", [("Riau", True), ("Kepulauan\nRiau", False)])
def test_one_file_is_read_in_many_tasks_unless_a_text_spans_lines(spark, tmp_path, name, divided):
    rows = [(i, name, 2020, "Padi", 1.0, 2.0, 3.0, "Kurang Akurat", 50.0) for i in range(500)]
    files.write_parquet(spark.createDataFrame(rows, catalog.GOLD_SCHEMA), str(tmp_path / "rows"))
    gold, database = spark.read.parquet(str(tmp_path / "rows")), f"one_file_{divided}".lower()
    names = catalog.publish(spark, gold, {}, str(tmp_path / "gold"), database, str(tmp_path / "db"), single_file=True)
    assert len(list((tmp_path / "gold").glob("*.csv"))) == 1
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        published = spark.table(names[catalog.GOLD_TABLE])
        assert (published.rdd.getNumPartitions() > 1) == divided
        assert sorted(map(tuple, published.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        spark.sql(f"DROP DATABASE {database} CASCADE")
