"""Reports that Silver leaves out, with what is wrong with them and names that the plot's other reports suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.functions.text import canonical_text
from panenlake.operators.cleaning import one_per_report, passes_silver

NAMES = ("provinsi", "komoditas")


def missing_columns(df: DataFrame):
    """The names of a row's columns that are null or NaN, in table order."""
    flags = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull() | F.isnan(c) if field.dataType.typeName() in ("double", "float") else c.isNull()
        flags.append(F.when(missing, F.lit(field.name)))
    return F.array_compact(F.array(*flags))


def reports_to_correct(reports: DataFrame) -> DataFrame:
    """One row for each report that Silver drops.

    ``masalah`` names the missing values, or the yield if there are none. A
    missing province or commodity is proposed if all other reports of the plot
    agree on it, whatever their spelling.
    """
    problems = missing_columns(reports)
    dropped = one_per_report(reports.where(~passes_silver(reports)).withColumn("masalah", F.when(F.size(problems) > 0, problems).otherwise(F.array(F.lit("produktivitas")))))
    nameless = dropped.where(F.col("provinsi").isNull() | F.col("komoditas").isNull()).select("plot_id").distinct()
    known = reports.select("plot_id", *[canonical_text(c).alias(c) for c in NAMES]).join(nameless, "plot_id", "left_semi")
    agreed = known.groupBy("plot_id").agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in NAMES])
    proposed = [F.when(F.col(c).isNull(), F.col(f"_{c}")).alias(f"usulan_{c}") for c in NAMES]
    return dropped.join(agreed, "plot_id", "left").select("report_id", "plot_id", "kabupaten_kota", "sumber", "masalah", *proposed)
