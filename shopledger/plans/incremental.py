"""Incremental ledger refresh: process newly landed income files only.

A run claims the files it has not processed yet, recomputes every shop day
that those files touch from all income landed so far (old files included),
merges the recomputed days into the ledger and then records the files as
processed. Recording comes last and recomputation is from scratch, not an
increment, so a run that stops at any point can simply be run again: the
same days are recomputed to the same figures and no file counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators import costs, detail as det, finance, sku
from shopledger.plans import ledger as ledger_plan
from shopledger.plans.reports import DAILY
from shopledger.sources import sinks

LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType(), True),
                           T.StructField("run_id", T.StringType(), True)])


class LedgerRefresh:
    """State of one incremental ledger: the ledger table and the log of processed files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger_path = os.path.join(root, "ledger")
        self.log_path = os.path.join(root, "processed_files")
        self.scratch = os.path.join(root, "scratch")

    def start_from(self, history: DataFrame) -> None:
        """Create the ledger from earlier ledger rows, once."""
        ledger_plan.begin_ledger(history, self.ledger_path)

    def processed(self) -> DataFrame:
        if sinks.table_exists(self.spark, self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def claim(self, income: DataFrame, run_id: str) -> DataFrame:
        """Files of `income` not processed yet, written down as this run's batch."""
        new = income.select("source_file").distinct().join(self.processed(), "source_file", "left_anti")
        path = os.path.join(self.scratch, f"batch-{run_id}")
        sinks.write_table(new.withColumn("run_id", F.lit(run_id)), path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def recompute(self, batch: DataFrame, income: DataFrame, lines: DataFrame, unit_costs: DataFrame,
                  rates: DataFrame, run_id: str) -> None:
        """Recompute the days touched by the batch's files and merge them into the ledger."""
        orders = det.order_income(income)
        touched = orders.join(batch.select("source_file"), "source_file", "left_semi").select(*DAILY).distinct()
        day_orders = orders.join(touched, list(DAILY), "left_semi")
        costed = costs.with_costs(sku.sku_ledger(det.order_detail(day_orders, lines), DAILY),
                                  costs.resolve_costs(unit_costs))
        computed = finance.profit_and_loss(day_orders, costed, DAILY, rates)
        ledger_plan.merge_into_ledger(self.spark, computed, self.ledger_path, run_id)

    def commit(self, batch: DataFrame) -> None:
        """Record the batch's files as processed."""
        sinks.append(batch, self.log_path)

    def run(self, income: DataFrame, lines: DataFrame, unit_costs: DataFrame, rates: DataFrame) -> int:
        """One refresh over the income landed so far; returns the number of new files."""
        ledger_plan.finish_merges(self.spark, self.ledger_path)
        run_id = ledger_plan.new_run_id()
        batch = self.claim(income, run_id)
        n = batch.count()
        if n:
            self.recompute(batch, income, lines, unit_costs, rates, run_id)
            self.commit(batch)
        return n

    def ledger(self) -> DataFrame:
        return ledger_plan.read_ledger(self.spark, self.ledger_path).select(*ledger_plan.OUTPUT_COLUMNS)
