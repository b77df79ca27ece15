"""The ledger as a Parquet table partitioned by settlement date, and its queries.

Every ledger row records the run that wrote it (`run_id`), when
(`written_at`) and, if it reports an upload, which (`upload_id`). Appending adds files; merging rewrites only the date
partitions whose rows change, through a staged copy so the table is never
read and overwritten by the same step. A merge that stopped half-way is
completed before anything else is read or written, so no order of stops,
appends and merges loses a row. One run at a time may write to a ledger.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators import ledger as led
from shopledger.plans import reports
from shopledger.schema import LEDGER
from shopledger.session import run_folder
from shopledger.sources import sinks

PARTITION = ("settlement_date",)
TABLE_SCHEMA = T.StructType(LEDGER.fields + [T.StructField("run_id", T.StringType(), True),
                                              T.StructField("upload_id", T.LongType(), True)])
OUTPUT_COLUMNS = led.LEDGER_COLUMNS


def new_run_id() -> str:
    return uuid.uuid4().hex


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def _in_table_order(rows: DataFrame, run_id: str) -> DataFrame:
    """Rows with the run's id, in table column order; rows without an `upload_id` get a null one."""
    given = {"run_id": F.lit(run_id)} | ({} if "upload_id" in rows.columns else {"upload_id": F.lit(None)})
    return rows.select(*[given.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields])


def _stamped(rows: DataFrame, run_id: str) -> DataFrame:
    """Ledger rows written by this run now."""
    return _in_table_order(rows.withColumn("written_at", F.localtimestamp()), run_id)


def ledger_from_history(history: DataFrame, path: str, run_id: str = "history") -> None:
    """Create the ledger table from earlier ledger rows, unchanged."""
    sinks.write_table(_in_table_order(history, run_id), path, PARTITION)


def finish_merges(spark: SparkSession, path: str) -> None:
    """Complete a merge of the ledger at `path` that stopped half-way, if there is one."""
    sinks.finish_swaps(spark, path, PARTITION, TABLE_SCHEMA)


def begin_ledger(history: DataFrame, path: str) -> None:
    """Start the ledger at `path` from earlier rows, unless there is one. A stop leaves none of them or lets the next call add the rest."""
    spark = history.sparkSession
    finish_merges(spark, path)
    if not sinks.table_exists(spark, path):
        sinks.swap_in_partitions(spark, _in_table_order(history, "history"), path, PARTITION)


def append_to_ledger(rows: DataFrame, path: str, run_id: str) -> None:
    """Append profit-and-loss rows; a day already present gets a second row."""
    finish_merges(rows.sparkSession, path)
    sinks.append(_stamped(rows, run_id), path, PARTITION)


def merge_into_ledger(spark: SparkSession, rows: DataFrame, path: str, run_id: str) -> None:
    """Merge profit-and-loss rows so each shop and day has exactly one row.

    Computed rows replace the day's earlier rows; days not computed keep their
    standing row (latest written); undated rows stay. Only date partitions that
    gain a computed row or hold repeated rows are rewritten. Re-running with
    the same rows gives the same ledger, also after a stop. The computed rows
    are written beside the ledger first, so their figures are worked out once.
    Only the days of the two are read whole; the rest of the ledger is read
    for its keys and figures, to find repeated rows.
    """
    finish_merges(spark, path)
    computed = f"{path}_computed/{run_id}"
    sinks.write_table(_stamped(rows, run_id), computed)
    rows = read_ledger(spark, computed)
    current = read_ledger(spark, path)
    repeated = led.duplicate_reports(current).select("settlement_date")
    touched = rows.select("settlement_date").unionByName(repeated).where(F.col("settlement_date").isNotNull()).distinct()
    # The days are the table's partitions, so this join lets Spark skip the files of all others.
    merged = led.merge_ledger(current.join(touched, "settlement_date", "left_semi"), rows.where("settlement_date is not null"))
    sinks.swap_in_partitions(spark, merged.select(*[f.name for f in TABLE_SCHEMA.fields]), path, PARTITION)


# ---- queries ----------------------------------------------------------------------------------------

def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after appending this run's daily profit and loss; `is_new` marks this run's rows."""
    inp = reports.Inputs(spark, folder)
    path = os.path.join(run_folder(spark, "ledger-append"), "ledger")
    ledger_from_history(inp.ledger, path)
    run_id = new_run_id()
    append_to_ledger(reports.daily_profit_and_loss(spark, folder), path, run_id)
    return read_ledger(spark, path).select(*OUTPUT_COLUMNS, (F.col("run_id") == run_id).alias("is_new"))


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after merging this run's daily profit and loss, one row per shop and day."""
    inp = reports.Inputs(spark, folder)
    base = run_folder(spark, "ledger-upsert")
    path = os.path.join(base, "ledger")
    ledger_from_history(inp.ledger, path)
    run_id = new_run_id()
    merge_into_ledger(spark, reports.daily_profit_and_loss(spark, folder), path, run_id)
    return read_ledger(spark, path).select(*OUTPUT_COLUMNS, (F.col("run_id") != run_id).alias("from_history"))


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier ledger rows cleaned for a spreadsheet export."""
    return led.clean_for_export(reports.Inputs(spark, folder).ledger)


def ledger_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Shop days written to the earlier ledger more than once."""
    return led.duplicate_reports(reports.Inputs(spark, folder).ledger)


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Standing ledger rows against recomputed daily profit and loss on shared days."""
    inp = reports.Inputs(spark, folder)
    return led.drift(inp.ledger, reports.daily_profit_and_loss(spark, folder))
