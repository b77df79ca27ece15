"""Approximate aggregates, file-overlap groups, return risk and settlement forecasts.

All of these run as ordinary distributed DataFrame work: sketches are
Spark's own (HyperLogLog++, quantile summaries), the overlap groups are an
iterative label propagation whose state is checkpointed between rounds, and
the model is Spark ML trained on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import sum0


def approx_distinct(detail: DataFrame, by: Sequence[str], column: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null `column` values per report key (HyperLogLog++).

    Sketches merge map-side, so the shuffle carries one small sketch per key
    and task. With a 2% standard error, 5% is about 2.5 standard errors;
    counts of 0 and 1 are exact.
    """
    return detail.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias("buyers"))


def approx_quantiles(df: DataFrame, by: Sequence[str], column: str,
                     probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of `column` per key; each result is an actual value of the column.

    The rank error is at most n / accuracy, well inside 1% of the row count.
    """
    q = F.percentile_approx(column, list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    return (df.where(F.col(column).isNotNull()).groupBy(*by).agg(q.alias("__q"))
            .select(*by, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))


def top_skus_by_units(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with most units per shop.

    Computed exactly: units per (shop, SKU) is one partially aggregated
    shuffle (a hot SKU collapses map-side), and the per-shop cut lets Spark
    forward at most k rows per shop and task. Exact values meet any
    approximation bound.
    """
    units = (lines.where(F.col("sku").isNotNull()).groupBy("shop_id", "sku")
             .agg(sum0("quantity").alias("units")))
    w = Window.partitionBy("shop_id").orderBy(F.col("units").desc(), F.col("sku").asc())
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("shop_id", "rank", "sku", "units"))


def file_links(lines: DataFrame) -> DataFrame:
    """Undirected links between export files that share an order.

    Each shared order links its files to the order's smallest file (a star,
    not every pair), which is enough for connectivity and keeps the edge
    count linear in the number of (order, file) pairs.
    """
    per_order = lines.select("shop_id", "order_id", F.col("line_source_file").alias("file")).distinct()
    roots = (per_order.groupBy("shop_id", "order_id")
             .agg(F.min("file").alias("root"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 2))
    star = (per_order.join(roots, ["shop_id", "order_id"])
            .where(F.col("file") != F.col("root"))
            .select(F.col("file").alias("src"), F.col("root").alias("dst")))
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_files(lines: DataFrame) -> DataFrame:
    """Group export files into connected components of shared orders.

    Min-label propagation with pointer jumping: each round every file takes
    the smallest label among itself and its neighbours, then jumps to its
    label's label. Labels are checkpointed each round (to the cluster's
    checkpoint folder) so the plan does not grow with the rounds; only a
    count of changed labels reaches the driver.
    """
    files = lines.select(F.col("line_source_file").alias("file")).distinct()
    links = file_links(lines).checkpoint()
    labels = files.select("file", F.col("file").alias("label")).checkpoint()
    while True:
        msgs = links.join(labels, links["src"] == labels["file"]).select(F.col("dst").alias("file"), "label")
        stepped = labels.unionByName(msgs).groupBy("file").agg(F.min("label").alias("label"))
        hop = stepped.select(F.col("file").alias("__f"), F.col("label").alias("__l"))
        jumped = (stepped.join(hop, stepped["label"] == hop["__f"], "left")
                  .select("file", F.least("label", F.coalesce("__l", "label")).alias("label")))
        new = jumped.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "__old"), "file")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_files"))
    return (labels.join(sizes, "label")
            .select(F.col("file").alias("line_source_file"), F.col("label").alias("group_id"), "group_files"))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Order-row settlement per shop and settlement date."""
    return orders.groupBy("shop_id", "settlement_date").agg(sum0("settlement").alias("settlement"))


def forecast_settlement(history: DataFrame, horizon: int = 14, keep: float = 0.9) -> DataFrame:
    """Forecast each shop's daily settlement for `horizon` days after its last day.

    The prediction for a day is the shop's weighted mean settlement on that
    weekday over its whole history; each week weighs `keep` times the week
    after it. Days without payouts since the shop's first day count as 0.
    Everything is a per-shop aggregate; the future dates are generated per
    shop with `sequence`, `horizon` rows each.
    """
    span = history.groupBy("shop_id").agg(F.min("settlement_date").alias("first_day"), F.max("settlement_date").alias("last_day"))
    week = F.floor(F.date_diff("last_day", "settlement_date") / 7)
    sums = (history.join(span, "shop_id").groupBy("shop_id", F.dayofweek("settlement_date").alias("dow"))
            .agg(F.sum(F.col("settlement") * F.pow(F.lit(keep), week)).alias("weighted")))
    future = (span.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"))
              .withColumn("forecast_date", F.date_add("last_day", F.col("horizon_day")))
              .withColumn("dow", F.dayofweek("forecast_date")))
    # How often the weekday came up from the first day to the last.
    before = F.pmod(F.dayofweek("last_day") - F.col("dow"), F.lit(7))
    times = F.floor((F.date_diff("last_day", "first_day") - before) / 7) + 1
    weight = (1 - F.pow(F.lit(keep), times)) / (1 - keep)
    return future.join(sums, ["shop_id", "dow"], "left").select(
        "shop_id", "forecast_date", "horizon_day",
        F.when(times > 0, F.coalesce(F.col("weighted") / weight, F.lit(0.0))).otherwise(0.0).alias("predicted_settlement"))
