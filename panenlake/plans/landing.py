"""Landing-zone jobs: confirm arrivals, parse landed CSV into Bronze, set aside bad records, merge parts.

The landed files are held as one row per line (``landing_lines``). Each job
writes its table under the lake's Bronze layer and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.operators import cleaning
from panenlake.plans.silver import refine_panel_job
from panenlake.session import workspace
from panenlake.sources import files, landing, tables


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    dest = workspace(spark, name)
    files.write_parquet(df, dest)
    return spark.read.parquet(dest)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: layout, line counts, header check; written as the arrival record."""
    return _written(spark, landing.file_inventory(tables.landing_lines(spark, data_dir)), "bronze/landing_inventory")


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, landing.quarantine(tables.landing_lines(spark, data_dir)), "bronze/quarantine")


def land_long_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long-layout Bronze rows; malformed records go to the quarantine table."""
    lines = tables.landing_lines(spark, data_dir)
    _written(spark, landing.quarantine(landing.long_lines(lines)), "bronze/quarantine_long")
    return _written(spark, landing.land_long(lines), "bronze/harvest_landed")


def land_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed district-panel Bronze rows; malformed records go to the quarantine table."""
    lines = tables.landing_lines(spark, data_dir)
    _written(spark, landing.quarantine(landing.wide_lines(lines)), "bronze/quarantine_wide")
    return _written(spark, landing.land_wide(lines), "bronze/district_panel_landed")


def landing_to_silver_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed lines to the Silver long table.

    Keeps a Bronze copy of the landed lines unchanged, quarantines malformed
    records, parses the rest, and applies the Silver cleaning and yield rules.
    """
    lines = landing.long_lines(tables.landing_lines(spark, data_dir))
    raw = _written(spark, lines, "bronze/landing_long_raw")
    _written(spark, landing.quarantine(raw), "bronze/quarantine_long")
    silver = cleaning.refine_long(landing.land_long(raw))
    return _written(spark, silver, "silver/harvest_landed")


def landing_to_silver_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed lines of district files to the Silver wide table, each row with the place it came from.

    Keeps a Bronze copy of the landed lines unchanged and sets malformed records aside.
    """
    raw = _written(spark, landing.wide_lines(tables.landing_lines(spark, data_dir)), "bronze/landing_wide_raw")
    _written(spark, landing.quarantine(raw), "bronze/quarantine_wide")
    result = refine_panel_job(landing.land_wide(raw), workspace(spark, "silver/district_panel_landed"), keep=("file_path", "line_number"))
    return spark.read.parquet(result.path)


def merge_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed dataset merged into one headed CSV text; written as one file per dataset."""
    merged = landing.merged_lines(tables.landing_lines(spark, data_dir))
    table = _written(spark, merged, "bronze/merged_lines")
    named = table.withColumn("name", F.regexp_extract("dataset", r"([^/]*)$", 1))
    files.write_text_per_group(named, workspace(spark, "export/merged_csv"), "name", "line_number")
    return table


# Reference SQL (DuckDB, tables as views under their own names).

MERGE_CSV_PARTS_SQL = """
WITH l AS (SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dataset, * FROM landing_lines),
h AS (SELECT dataset, 1 AS line_number, regexp_replace(line, '^\\x{FEFF}', '') AS line FROM l
      WHERE line_number = 1 QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY file_path) = 1)
SELECT dataset, CAST(line_number AS BIGINT) AS line_number, line FROM h
UNION ALL
SELECT dataset, 1 + row_number() OVER (PARTITION BY dataset ORDER BY file_path, line_number), line
FROM l WHERE line_number > 1 AND line <> ''
"""
