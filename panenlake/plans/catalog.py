"""Publishing Gold and its summaries as catalog tables.

Every statement can be rerun: the database is created only if absent, the
external table is dropped (its files stay) and declared again over the
freshly written CSV, and summary tables are overwritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panenlake.sources import files

DATABASE = "pertanian_db"
GOLD_TABLE = "hasil_prediksi"

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("provinsi", T.StringType()),
        T.StructField("tahun", T.IntegerType()),
        T.StructField("komoditas", T.StringType()),
        T.StructField("luas_panen_ha", T.DoubleType()),
        T.StructField("produksi_ton", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("akurasi_prediksi", T.StringType()),
        T.StructField("persentase_error", T.DoubleType()),
    ]
)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None, comment: str | None = None) -> None:
    """Create a database if it does not exist yet."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {_ident(name)}"
    if comment:
        stmt += f" COMMENT {_sql_string(comment)}"
    if location:
        stmt += f" LOCATION {_sql_string(location)}"
    spark.sql(stmt)


def register_external_csv(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType,
                          comment: str | None = None, multi_line: bool = True) -> None:
    """Declare a typed external table over a headed CSV folder, replacing an earlier declaration.

    Dropping an external table removes only its catalog entry; the files stay.
    Without ``multi_line`` every line is a row, and Spark can read one file in many tasks.
    """
    qualified = f"{_ident(database)}.{_ident(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    cols = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    given = files.READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    options = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in given.items() if k != "mode")
    stmt = f"CREATE TABLE {qualified} ({cols}) USING csv OPTIONS ({options}) LOCATION {_sql_string(path)}"
    if comment:
        stmt += f" COMMENT {_sql_string(comment)}"
    spark.sql(stmt)


def create_table_as(df: DataFrame, database: str, name: str) -> str:
    """Store a query result as a managed table, replacing an earlier one."""
    qualified = f"{database}.{name}"
    df.write.mode("overwrite").saveAsTable(qualified)
    return qualified


def table_counts(spark: SparkSession, qualified: dict[str, str]) -> DataFrame:
    """One row per table: its short name and the row count a scan returns."""
    parts = [
        spark.table(q).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, q in qualified.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(spark: SparkSession, gold: DataFrame, summaries: dict[str, DataFrame], gold_path: str,
            database: str = DATABASE, location: str | None = None, single_file: bool = False) -> dict[str, str]:
    """Write Gold as headed CSV, declare it as an external table, and store each summary as a table.

    ``gold`` is read from storage several times. With ``single_file`` its CSV is
    one file, which readers can still divide as long as no text in it spans lines.
    Returns the qualified name of every table published.
    """
    create_database(spark, database, location, "Crop production predictions and summaries")
    rows = gold.select(*GOLD_SCHEMA.fieldNames())
    if single_file:
        files.write_csv_single(rows, gold_path, is_stored=True)
    else:
        files.write_csv(rows, gold_path)
    multi_line = not single_file or files.spans_lines(rows)
    register_external_csv(spark, database, GOLD_TABLE, gold_path, GOLD_SCHEMA, "Gold predictions with error columns", multi_line)
    names = {GOLD_TABLE: f"{database}.{GOLD_TABLE}"}
    for name, df in summaries.items():
        names[name] = create_table_as(df, database, name)
    return names
