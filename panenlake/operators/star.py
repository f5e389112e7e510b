"""A star schema of the lake: facts that refer to shared regions and commodities.

Ids are hashes of the canonical names. Facts thus get theirs without a join, and
a region keeps its id whatever is added later.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panenlake.functions.text import canonical_text, district_name, district_type, squeeze_spaces

REGION = ("provinsi", "kabupaten_kota", "jenis")


def _id(*names: Column) -> Column:
    """A hash that tells a null from a missing neighbour, as plain hashes of several columns don't."""
    return F.xxhash64(F.to_json(F.struct(*(name.alias(f"n{i}") for i, name in enumerate(names)))))


def with_region(rows: DataFrame) -> DataFrame:
    """Replace the names of province and district by canonical ones; add the district's type and ``wilayah_id``.

    A null district has neither name nor type and is a region of its own.
    """
    district = squeeze_spaces("kabupaten_kota")
    named = rows.withColumns({"provinsi": canonical_text("provinsi"), "kabupaten_kota": district_name(district), "jenis": district_type(district)})
    return named.withColumn("wilayah_id", _id(*(F.col(c) for c in REGION)))


def with_commodity(rows: DataFrame) -> DataFrame:
    """Replace the commodity by its canonical name and add ``komoditas_id``."""
    return rows.withColumn("komoditas", canonical_text("komoditas")).withColumn("komoditas_id", _id(F.col("komoditas")))


def dimension(facts: list[DataFrame], key: str, names: tuple[str, ...]) -> DataFrame:
    """Each distinct ``key`` of the facts with its names."""
    parts = [fact.select(key, *names).distinct() for fact in facts]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.distinct()


def with_fact_counts(regions: DataFrame, facts: Mapping[str, DataFrame], key: str = "wilayah_id") -> DataFrame:
    """Add how many rows of each fact table refer to a region, under the mapping's names."""
    for name, fact in facts.items():
        regions = regions.join(fact.groupBy(key).agg(F.count("*").alias(name)), key, "left").fillna(0, [name])
    return regions
