"""Profiling and validation jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panenlake.operators import panel, quality
from panenlake.operators.ml import FEATURES, TARGET
from panenlake.sources import tables

MEASURES = ("tahun", "luas_panen_ha", "produksi_ton", "curah_hujan_mm", "kelembapan_pct", "suhu_celsius")

# Checks on the long harvest table before it is refined.
REQUIRED = ("provinsi", "tahun", "komoditas", "luas_panen_ha", "produksi_ton", "curah_hujan_mm", "kelembapan_pct", "suhu_celsius")
NUMERIC = MEASURES
CRITICAL = ("provinsi", "tahun", "komoditas", "produksi_ton")


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_report(tables.stored_table(spark, data_dir, tables.HARVEST_REPORTS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(tables.stored_table(spark, data_dir, tables.HARVEST_REPORTS))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_columns(tables.reports(spark, data_dir), MEASURES)


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_dataset(tables.stored_table(spark, data_dir, tables.HARVEST_REPORTS), 1, REQUIRED, NUMERIC, CRITICAL)


def validate_district_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.validate_panel(tables.district_panel(spark, data_dir))


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features found among the harvest report columns, in requested order."""
    return quality.resolved_feature_table(tables.stored_table(spark, data_dir, tables.HARVEST_REPORTS), FEATURES, TARGET)


# Reference SQL (DuckDB, tables as views under their own names).

_DOUBLES = ("luas_panen_ha", "produksi_ton", "curah_hujan_mm", "kelembapan_pct", "suhu_celsius")

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in _DOUBLES else "CAST(0 AS BIGINT)")
    + " AS nans FROM harvest_reports"
    for c in tables.REPORT_COLUMNS
)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max "
    "FROM harvest_reports"
    for c in MEASURES
)

VALIDATE_DATASET_SQL = f"""
WITH c AS (SELECT count(*) AS r, {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in CRITICAL)} AS nulls
           FROM harvest_reports)
SELECT 'row_count' AS "check", r AS observed, r >= 1 AS passed FROM c
UNION ALL SELECT 'required_columns', 0, true
UNION ALL SELECT 'numeric_types', 0, true
UNION ALL SELECT 'critical_nulls', nulls, nulls = 0 FROM c
"""

_PANEL_FLOATS = [c for c in tables.PANEL_COLUMNS if c.startswith(("luas", "produksi")) and not c.endswith(("2023", "2024"))]
_PANEL_INCOMPLETE = " OR ".join([f"{c} IS NULL" for c in tables.PANEL_COLUMNS] + [f"isnan({c})" for c in _PANEL_FLOATS])
_PANEL_NONPOSITIVE = " OR ".join(f"coalesce(luas_panen_{y} <= 0, false)" for y in tables.PANEL_YEARS)

VALIDATE_DISTRICT_PANEL_SQL = f"""
WITH c AS (SELECT count(*) AS r, count(*) FILTER (WHERE {_PANEL_INCOMPLETE}) AS inc,
                  count(*) FILTER (WHERE {_PANEL_NONPOSITIVE}) AS nonpos,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM district_panel)) AS dr,
                  (SELECT count(*) FROM (SELECT DISTINCT provinsi, kabupaten_kota FROM district_panel)) AS dk
           FROM district_panel)
SELECT 'rows' AS "check", r AS observed, r > 0 AS passed FROM c
UNION ALL SELECT 'repeated_rows', r - dr, r - dr = 0 FROM c
UNION ALL SELECT 'rows_with_null', inc, inc = 0 FROM c
UNION ALL SELECT 'nonpositive_area', nonpos, nonpos = 0 FROM c
UNION ALL SELECT 'repeated_districts', dr - dk, dr - dk = 0 FROM c
"""
