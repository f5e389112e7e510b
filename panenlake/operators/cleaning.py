"""Bronze to Silver cleaning rules.

The Silver long table keeps the rows of the harvest reports that are
complete (no null or NaN anywhere) and have a positive yield, and adds the
yield and its band. All steps are narrow transformations: they filter and
project within each partition and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.functions.expressions import is_finite, productivity, productivity_band, safe_ratio
from panenlake.functions.text import canonical_text


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any column."""
    return df.dropna(how="any")


def drop_incomplete_subset(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def with_productivity(df: DataFrame, production: str = "produksi_ton", area: str = "luas_panen_ha",
                      name: str = "produktivitas") -> DataFrame:
    """Append production / area, unrounded; null when the area is 0."""
    return df.withColumn(name, productivity(production, area))


def keep_positive(df: DataFrame, col: str = "produktivitas") -> DataFrame:
    """Keep rows whose ``col`` is above 0; a null drops the row, +Infinity stays."""
    return df.filter(F.col(col) > 0)


def with_productivity_band(df: DataFrame, col: str = "produktivitas",
                           name: str = "kategori_produktivitas") -> DataFrame:
    return df.withColumn(name, productivity_band(col))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection with repeated names removed."""
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return df.select(*[F.col(f"`{c}`") for c in seen])


def round_measures(df: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """Round the given measure columns half up to ``scale`` decimals, after any aggregation."""
    return df.withColumns({c: F.round(F.col(f"`{c}`"), scale) for c in cols})


def refine_long(bronze: DataFrame, band: bool = True) -> DataFrame:
    """Silver long table: complete rows with a positive yield, plus the yield band.

    Repeated rows stay repeated; columns and text are unchanged.
    """
    silver = keep_positive(with_productivity(drop_incomplete(bronze)))
    return with_productivity_band(silver) if band else silver


def complete_row(df: DataFrame):
    """True where no column of ``df`` is null and no floating column is NaN: the rows ``drop_incomplete`` keeps."""
    complete = F.lit(True)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        ok = c.isNotNull()
        if field.dataType.typeName() in ("double", "float"):
            ok = ok & ~F.isnan(c)
        complete = complete & ok
    return complete


def passes_silver(df: DataFrame, production: str = "produksi_ton", area: str = "luas_panen_ha"):
    """True where the row would reach the Silver long table: complete, with a positive yield."""
    return complete_row(df) & F.coalesce(productivity(production, area) > 0, F.lit(False))


def cleaning_counts(bronze: DataFrame, production: str = "produksi_ton", area: str = "luas_panen_ha") -> DataFrame:
    """Rows at the start, after the completeness rule and after the yield rule, in one pass.

    All three counts come from a single aggregate over one scan.
    """
    complete = complete_row(bronze)
    positive = complete & (productivity(production, area) > 0)
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete).alias("after_incomplete"),
        F.count_if(positive).alias("after_positive"),
    ).select(
        "rows_in",
        "after_incomplete",
        "after_positive",
        (F.col("rows_in") - F.col("after_incomplete")).alias("dropped_incomplete"),
        (F.col("after_incomplete") - F.col("after_positive")).alias("dropped_positive"),
    )


def one_per_report(df: DataFrame, key: str = "report_id") -> DataFrame:
    """Keep one row per report; resent copies are identical, so any copy will do.

    Spark plans this as an aggregate with a map-side partial step (sort-based,
    since the kept columns include text), so a report sent many times is
    collapsed before the shuffle and the sort can spill.
    """
    return df.dropDuplicates([key])


def silver_one_per_report(bronze: DataFrame) -> DataFrame:
    """Silver rules applied to one row per report.

    The rules look at one row at a time and resent copies are identical, so
    filtering first and then dropping copies gives the same rows as the other
    order, while the filters run map-side and shrink the shuffle.
    """
    return one_per_report(refine_long(bronze))


def deduped_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows, one per report, with finite area and production."""
    return finite_silver(silver_one_per_report(bronze))


def finite_silver(silver: DataFrame) -> DataFrame:
    """Silver rows restricted to finite area and production."""
    return silver.filter(is_finite("luas_panen_ha") & is_finite("produksi_ton"))


def with_canonical_names(df: DataFrame, cols: Sequence[str] = ("provinsi", "komoditas")) -> DataFrame:
    """Add ``<col>_kanonik`` for each name column."""
    return df.select("*", *[canonical_text(c).alias(f"{c}_kanonik") for c in cols])


def weighted_yield(production: str = "produksi_ton", area: str = "luas_panen_ha"):
    """sum(production) / sum(area) as an aggregate; null for a zero area sum."""
    return safe_ratio(F.sum(production), F.sum(area))
