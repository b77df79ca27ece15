"""Analytic queries over a folder of exports: sketches, groups, model, forecast."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import analytics, risk
from shopledger.plans.reports import DAILY, Inputs
from shopledger.session import run_folder
from shopledger.sources import sinks

# Lines of orders settled from this day on are scored; earlier ones train the model.
RISK_SCORING_START = dt.date(2025, 6, 1)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per shop and settlement date."""
    return analytics.approx_distinct(Inputs(spark, folder).detail(), DAILY, "buyer")


def approx_settlement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order settlement per shop."""
    q = analytics.approx_quantiles(Inputs(spark, folder).orders(), ("shop_id",), "settlement")
    return q.select("shop_id", *[F.col(c).cast("long").alias(c) for c in ("p50", "p90", "p99")])


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling SKUs by units per shop."""
    return analytics.top_skus_by_units(Inputs(spark, folder).lines, 10)


def export_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Order-export files grouped by shared orders."""
    return analytics.connected_files(Inputs(spark, folder).lines)


def return_risk_scores(spark: SparkSession, folder: str, start: dt.date = RISK_SCORING_START) -> DataFrame:
    """Scored lines with their labels, for evaluation: train before `start`, score from it.

    The lines are written with their order's facts and again with their
    return rates, so that the model's many passes only read a table.
    """
    inp, out = Inputs(spark, folder), run_folder(spark, "return-risk")

    def written(df: DataFrame, name: str) -> DataFrame:
        sinks.write_table(df, os.path.join(out, name))
        return sinks.read_back(spark, os.path.join(out, name), df)

    x = written(risk.line_features(inp.lines, inp.orders()).where("last_settled is not null"), "lines")
    # An order with payouts on both sides of the start is scored, so its label must not be learnt.
    early = F.col("last_settled") < F.lit(start)
    sku_rates, shop_rates, prior = risk.return_rates(x.where(early))
    rated = written(risk.with_rates(x, written(sku_rates, "sku_rates"), written(shop_rates, "shop_rates"), prior), "rated_lines")
    scored, _ = risk.train_and_score(rated.where(early), rated.where(~early))
    return scored


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of an approved return for every line of orders settled from June 2025."""
    return return_risk_scores(spark, folder).select("shop_id", "order_id", "sku", "p_return")


def daily_settlement_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's settlement forecast for the 14 days after its last payout day."""
    history = analytics.daily_totals(Inputs(spark, folder).orders())
    return analytics.forecast_settlement(history, horizon=14)
