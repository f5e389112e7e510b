"""Estimates for reports that lack their production, from what the commodity usually yields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite

#: The yields between which 80 % of a commodity's reports lie, and the middle one.
SHARES = {"batas_bawah": 0.1, "estimasi_ton": 0.5, "batas_atas": 0.9}


def with_estimates(rows: DataFrame, train: DataFrame, commodity: str = "komoditas_kanonik", area: str = "luas_panen_ha",
                   yields: str = "produktivitas") -> DataFrame:
    """Add ``estimasi_ton`` and the range ``batas_bawah`` to ``batas_atas`` that holds the truth in 80 % of cases.

    They are the area times yields of the commodity's training reports, and null
    without a finite area above 0 or without a training report of the commodity.
    """
    usual = train.groupBy(commodity).agg(F.percentile_approx(yields, list(SHARES.values())).alias("_yields"))
    known = is_finite(area) & (F.col(area) > 0)
    tonnes = {name: F.when(known, F.col(area) * F.col("_yields")[i]) for i, name in enumerate(SHARES)}
    return rows.join(usual, commodity, "left").withColumns(tonnes).drop("_yields")


def share_within(rows: DataFrame, actual: str = "produksi_ton") -> DataFrame:
    """One row: how many reports have an estimate, and the percentage whose production lies in its range."""
    inside = F.col(actual).between(F.col("batas_bawah"), F.col("batas_atas"))
    return rows.where("estimasi_ton is not null").agg(F.count("*").alias("n"), (F.avg(inside.cast("int")) * 100).alias("persen_dalam_rentang"))
