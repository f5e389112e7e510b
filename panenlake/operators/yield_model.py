"""A production model fit for use: a forest that learns yields, and what its predictions rest on.

Production is area times yield, and areas differ by orders of magnitude. The
forest therefore learns the logarithm of the yield, and its answer is scaled by
the field's area. Reports entered in kilograms are a thousand times too high;
one of them would outweigh all others, so they are kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panenlake.operators.ml import spread_over_cores
from panenlake.operators.stats import exact_median

AREA, YIELD, COMMODITY = "luas_panen_ha", "produktivitas", "komoditas_kanonik"
SLIP = "salah_satuan"
#: Columns that scoring adds and nobody needs afterwards.
_INNER = ("_komoditas", "_features", "_log_yield")
#: Rows among which a feature's values are swapped.
SWAP_ROWS = 10_000


def with_unit_slips(rows: DataFrame, train: DataFrame, factor: float = 100.0) -> DataFrame:
    """Add ``salah_satuan``: whether a yield exceeds ``factor`` times the median of its commodity's training reports.

    It is false where no training report has the commodity.
    """
    medians = exact_median(train, COMMODITY, YIELD)
    slip = F.coalesce(F.col(YIELD) > F.col("median") * factor, F.lit(False))
    return rows.join(medians, COMMODITY, "left").withColumn(SLIP, slip).drop("median")


def fit_yield_forest(train: DataFrame, numeric: Sequence[str], trees: int = 30, depth: int = 8, seed: int = 42) -> PipelineModel:
    """Fit the forest on ``numeric`` columns and the commodity; as one pipeline it predicts tonnes from raw columns.

    A commodity that training never saw is a category of its own.
    """
    rows = spread_over_cores(train.select(*numeric, COMMODITY, F.log(YIELD).alias("_label"))).persist()
    try:
        names = StringIndexer(inputCol=COMMODITY, outputCol="_komoditas", handleInvalid="keep").fit(rows)
        forest = RandomForestRegressor(
            featuresCol="_features", labelCol="_label", predictionCol="_log_yield", numTrees=trees, maxDepth=depth, seed=seed,
            maxBins=max(32, len(names.labels) + 1), minInstancesPerNode=5,
        )
        tonnes = SQLTransformer(statement=f"SELECT *, exp(_log_yield) * {AREA} AS prediction FROM __THIS__")
        return Pipeline(stages=[names, VectorAssembler(inputCols=[*numeric, "_komoditas"], outputCol="_features"), forest, tonnes]).fit(rows)
    finally:
        rows.unpersist()


def predict_tonnes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop(*_INNER)


def swapped_errors(model: PipelineModel, test: DataFrame, features: Sequence[str], key: str = "report_id", target: str = "produksi_ton") -> DataFrame:
    """How much worse the model predicts once one feature's values are swapped among the rows: a row for each feature.

    Rows are dealt into groups by a hash of their key; in each, in random order,
    every row takes the value of the one before it and the first that of the
    last. All features are swapped in one pass and scored in one more.
    """
    groups = max(1, test.count() // SWAP_ROWS)
    own = F.struct(*features)
    order = Window.partitionBy("_group").orderBy(F.xxhash64(key, F.lit("order")), key)
    last = F.last(own).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dealt = test.withColumn("_group", F.pmod(F.xxhash64(key, F.lit("group")), F.lit(groups)))
    dealt = dealt.select(target, own.alias("_own"), F.coalesce(F.lag(own).over(order), last).alias("_other"))
    variants = [F.struct(F.lit(swapped).alias("fitur"), *[F.col("_other" if f == swapped else "_own")[f].alias(f) for f in features])
                for swapped in ("", *features)]
    scored = predict_tonnes(model, dealt.select(target, F.explode(F.array(*variants)).alias("v")).select(target, "v.*"))
    errors = scored.groupBy("fitur").agg(F.avg(F.abs(F.col("prediction") - F.col(target))).alias("mae_diacak"))
    mae = errors.where("fitur = ''").select(F.col("mae_diacak").alias("mae"))
    rise = (F.col("mae_diacak") - F.col("mae")) * 100 / F.col("mae")
    table = errors.where("fitur <> ''").join(F.broadcast(mae)).select("fitur", "mae", "mae_diacak", rise.alias("kenaikan_persen"))
    rank = F.row_number().over(Window.orderBy(F.desc("kenaikan_persen"), "fitur"))  # a row for each feature
    return table.withColumn("peringkat", rank)
