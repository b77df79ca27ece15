"""Return-risk model: the chance that an order line ends in an approved return.

A Spark ML pipeline trained on the cluster. Features are what is known about
a line before its return is decided: shop, SKU, reported status, province,
quantity and its order's payout. SKU and shop also enter as smoothed return
rates learnt from the training lines (target encoding, one aggregate each),
which carries most of the signal for sparse categories. The return fields
themselves are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import status_of
from shopledger.schema import APPROVED_RETURN

CATEGORICAL = ("status", "province", "shop_key")
NUMERIC = ("log_qty", "log_pay", "paid_nothing", "sku_rate", "shop_rate", "sku_lines")


def line_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's payout facts; one output row per input line.

    The order facts are aggregated per (shop, order) before the join, so an
    order exported twice does not duplicate its lines.
    """
    per_order = (orders.groupBy("shop_id", "order_id")
                 .agg(F.min("settlement_date").alias("first_settled"),
                      F.max("settlement_date").alias("last_settled"),
                      F.max("settlement").alias("order_settlement")))
    x = lines.join(per_order, ["shop_id", "order_id"], "left")
    label = F.coalesce(F.col("return_status") == F.lit(APPROVED_RETURN), F.lit(False)).cast("double")
    pay = F.coalesce(F.col("order_settlement"), F.lit(0)).cast("double")
    return x.select(
        "shop_id", "order_id", "sku", "first_settled", "last_settled",
        F.coalesce(status_of("order_status"), F.lit("(none)")).alias("status"),
        F.coalesce("province", F.lit("(none)")).alias("province"),
        F.col("shop_id").cast("string").alias("shop_key"),
        F.log1p(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("double")).alias("log_qty"),
        (F.signum(pay) * F.log1p(F.abs(pay))).alias("log_pay"),
        (pay <= 0).cast("double").alias("paid_nothing"),
        label.alias("label"))


def _rates(train: DataFrame, keys: list[str], name: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed return rate per key: (returns + weight * prior) / (lines + weight)."""
    return (train.groupBy(*keys)
            .agg(((F.sum("label") + F.lit(weight * prior)) / (F.count(F.lit(1)) + F.lit(weight))).alias(name),
                 F.log1p(F.count(F.lit(1)).cast("double")).alias(f"{name}_lines")))


def return_rates(train: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return rates of SKUs and of shops in the training lines, and the rate of all lines."""
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    return _rates(train, ["shop_id", "sku"], "sku_rate", prior), _rates(train, ["shop_id"], "shop_rate", prior), prior


def with_rates(df: DataFrame, sku_rates: DataFrame, shop_rates: DataFrame, prior: float) -> DataFrame:
    """Lines with the return rates of their SKU and shop; `prior` where the training lines have none."""
    x = df.join(shop_rates.drop("shop_rate_lines"), "shop_id", "left").join(sku_rates, ["shop_id", "sku"], "left")
    return (x.withColumn("sku_rate", F.coalesce("sku_rate", F.lit(prior)))
            .withColumn("shop_rate", F.coalesce("shop_rate", F.lit(prior)))
            .withColumn("sku_lines", F.coalesce("sku_rate_lines", F.lit(0.0))))


def train_and_score(train: DataFrame, score: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fit the pipeline on `train` (lines with rates and labels) and score `score`; returns p_return per line.

    Training reads `train` several times, so it should be a table.
    """
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score).withColumn("p_return", vector_to_array("probability")[1])
    return scored, model


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_return against the label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored)
