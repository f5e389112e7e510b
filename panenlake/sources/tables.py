"""The lake's input tables and their declared schemas.

Tables are Parquet datasets named after the table under one data folder.
Schemas are declared, not inferred, so a read never scans the data to guess
types and a missing or drifted column fails at analysis time.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HARVEST_REPORTS = "harvest_reports"
HARVEST_FORECASTS = "harvest_forecasts"
DISTRICT_PANEL = "district_panel"
LANDING_LINES = "landing_lines"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("plot_id", T.LongType()),
        T.StructField("provinsi", T.StringType()),
        T.StructField("kabupaten_kota", T.StringType()),
        T.StructField("tahun", T.IntegerType()),
        T.StructField("komoditas", T.StringType()),
        T.StructField("luas_panen_ha", T.DoubleType()),
        T.StructField("produksi_ton", T.DoubleType()),
        T.StructField("curah_hujan_mm", T.DoubleType()),
        T.StructField("kelembapan_pct", T.DoubleType()),
        T.StructField("suhu_celsius", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("sumber", T.StringType()),
        T.StructField("catatan", T.StringType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("estimate_ton", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("metode", T.StringType()),
    ]
)

PANEL_YEARS = tuple(range(2018, 2025))
# The last two years of the panel hold whole numbers.
PANEL_INT_YEARS = (2023, 2024)


def _panel_fields():
    fields = [T.StructField("provinsi", T.StringType()), T.StructField("kabupaten_kota", T.StringType())]
    for prefix in ("luas_panen", "produksi_padi"):
        for y in PANEL_YEARS:
            kind = T.IntegerType() if y in PANEL_INT_YEARS else T.DoubleType()
            fields.append(T.StructField(f"{prefix}_{y}", kind))
    return fields


PANEL_SCHEMA = T.StructType(_panel_fields())
PANEL_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    HARVEST_REPORTS: REPORT_SCHEMA,
    HARVEST_FORECASTS: FORECAST_SCHEMA,
    DISTRICT_PANEL: PANEL_SCHEMA,
    LANDING_LINES: LANDING_SCHEMA,
}

REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lake table with the columns it really has. Spark's reader fails at once when the path is missing."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet rows with the declared columns and types; raises when one is not there, rather than filling it with nulls."""
    stored = spark.read.parquet(path).columns
    if missing := [f.name for f in schema.fields if f.name not in stored]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lake table with its declared columns and types."""
    if name not in SCHEMAS:
        return stored_table(spark, data_dir, name)
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HARVEST_REPORTS)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HARVEST_FORECASTS)


def district_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DISTRICT_PANEL)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES)
