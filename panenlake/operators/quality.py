"""Profiling and data-quality checks.

Each profile is one aggregate over one scan of the table: the per-column
counts are computed side by side in a single ``agg`` and then turned into
one row per column with ``stack``, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, and Spark SQL simple type name."""
    spark: SparkSession = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, name string, type string"
    return spark.createDataFrame(rows, schema)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: table rows, nulls, and NaN values (NaN is not counted as null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(_quote(f.name))
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, _FLOATING) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"_x{i}"))
    one = df.agg(*aggs)
    entries = ", ".join(f"{_lit_sql(f.name)}, _n{i}, _x{i}" for i, f in enumerate(df.schema.fields))
    stacked = one.select("_rows", F.expr(f"stack({len(df.schema.fields)}, {entries}) AS (column_name, nulls, nans)"))
    return stacked.select("column_name", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"))


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: non-null count, mean, sample standard deviation, min and max, as doubles.

    Spark orders NaN above +Infinity, so a column holding NaN reports NaN as its max.
    """
    names = list(cols) if cols else [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    aggs = []
    for i, name in enumerate(names):
        c = F.col(_quote(name)).cast("double")
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.avg(c).alias(f"_m{i}"),
            F.stddev_samp(c).alias(f"_s{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = ", ".join(f"{_lit_sql(n)}, _c{i}, _m{i}, _s{i}, _lo{i}, _hi{i}" for i, n in enumerate(names))
    return one.select(F.expr(f"stack({len(names)}, {entries}) AS (column_name, count, mean, stddev, min, max)"))


def resolve_features(columns: Sequence[str], features: Sequence[str], target: str) -> list[str]:
    """Requested features present among ``columns``, in requested order and case-sensitively.

    Raises ``ValueError`` when none remain, and then when the target is missing.
    """
    present = set(columns)
    kept = [f for f in features if f in present]
    if not kept:
        raise ValueError(f"none of the features {list(features)} is a column")
    if target not in present:
        raise ValueError(f"target column {target!r} is missing")
    return kept


def resolved_feature_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The resolved features as rows of position and name."""
    kept = resolve_features(df.columns, features, target)
    return df.sparkSession.createDataFrame([(i + 1, f) for i, f in enumerate(kept)], "position int, feature string")


def validate_dataset(df: DataFrame, min_rows: int, required: Sequence[str], numeric: Sequence[str],
                     critical: Sequence[str]) -> DataFrame:
    """Four pass-or-fail checks: row count, required columns, numeric types, nulls in critical columns.

    The schema checks read only the schema; the two data checks share one aggregate.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = sum(1 for c in required if c not in types)
    not_numeric = sum(1 for c in numeric if c in types and not isinstance(types[c], _NUMERIC))
    present_critical = [c for c in critical if c in types]
    nulls = sum((F.count_if(F.col(_quote(c)).isNull()) for c in present_critical), F.lit(0).cast("bigint"))
    one = df.agg(F.count(F.lit(1)).alias("_rows"), nulls.alias("_nulls"))
    checks = (
        f"stack(4, 'row_count', _rows, 'required_columns', CAST({missing} AS BIGINT), "
        f"'numeric_types', CAST({not_numeric} AS BIGINT), 'critical_nulls', _nulls) AS (check, observed)"
    )
    out = one.select(F.expr(checks)).select("check", F.col("observed").cast("bigint"))
    passed = F.when(F.col("check") == "row_count", F.col("observed") >= min_rows).otherwise(F.col("observed") == 0)
    return out.withColumn("passed", passed)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given; Spark plans it as a distributed top-k."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
