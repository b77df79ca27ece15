"""Structured Streaming jobs over landing folders of exports.

Files land in a folder as they arrive (in arrival order); each job reads the
folder as a stream with a declared schema, keeps its progress and state in a
checkpoint folder, and writes with exactly-once sinks: the Parquet file sink,
or a keyed upsert per micro-batch that gives the same table when a batch is
replayed after a restart. `run` processes everything that has landed and
stops, which is how a scheduled job drives them; a long-running deployment
uses a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions import is_order_row, parse_order_time, status_of
from shopledger.schema import ORDER_LINES, SETTLEMENT_ROWS
from shopledger.sources import sinks

INCOME_COLUMNS = ("source_file", "source_row", "shop_id", "row_level", "order_id", "order_ts", "settlement_date",
                  "settlement")

TOTALS_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("settlement_date", T.DateType()),
    T.StructField("order_rows", T.LongType()), T.StructField("revenue", T.LongType()),
    T.StructField("settlement", T.LongType())])

STATUS_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("shop_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()), T.StructField("alert_day", T.DateType())])


def read_landing(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _checkpoint(root: str, name: str) -> str:
    return os.path.join(root, name)


def income_ingest(spark: SparkSession, landing: str, out: str, checkpoints: str,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Land settlement rows continuously: typed rows by settlement date, unreadable dates aside.

    Two file-sink queries over the same landing folder (accepted rows and
    quarantine), each with its own checkpoint. The checkpoint hands every
    landed file to a query once, so no row is lost or written twice however
    late it arrives, and no state is kept.
    """
    stream = read_landing(spark, landing, SETTLEMENT_ROWS, max_files_per_trigger)
    parsed = stream.withColumn("order_ts", parse_order_time("order_date"))
    bad = F.col("order_date").isNotNull() & F.col("order_ts").isNull()
    good = parsed.where(~bad)
    quarantine = parsed.where(bad).withColumn("reason", F.lit("unreadable order_date"))
    q1 = (good.writeStream.format("parquet").partitionBy("settlement_date")
          .option("checkpointLocation", _checkpoint(checkpoints, "income"))
          .trigger(availableNow=True).start(os.path.join(out, "income")))
    q2 = (quarantine.writeStream.format("parquet")
          .option("checkpointLocation", _checkpoint(checkpoints, "income_quarantine"))
          .trigger(availableNow=True).start(os.path.join(out, "income_quarantine")))
    return [q1, q2]


def _upsert_sink(path: str, keys, partition_by, schema):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_by_key(batch.sparkSession, batch, path, keys, partition_by, schema)
    return write


def daily_settlement_totals(spark: SparkSession, landing: str, out: str, checkpoints: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running order-row count, revenue and settlement per shop and settlement date.

    A stateful aggregation in update mode: each micro-batch emits only the
    changed keys, which are upserted into a table partitioned by date.
    """
    stream = read_landing(spark, landing, SETTLEMENT_ROWS, max_files_per_trigger)
    totals = (stream.where(is_order_row())
              .groupBy("shop_id", "settlement_date")
              .agg(F.count(F.lit(1)).alias("order_rows"),
                   F.coalesce(F.sum("product_price"), F.lit(0)).alias("revenue"),
                   F.coalesce(F.sum("settlement"), F.lit(0)).alias("settlement")))
    sink = _upsert_sink(os.path.join(out, "daily_totals"), ["shop_id", "settlement_date"],
                        ["settlement_date"], TOTALS_SCHEMA)
    return (totals.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", _checkpoint(checkpoints, "daily_totals"))
            .trigger(availableNow=True).start())


def status_counts(spark: SparkSession, landing: str, out: str, checkpoints: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running distinct orders per shop and reported status from the order-line stream.

    Each (shop, status, order) is kept once in state, then counted; the
    state is keyed and spread over the cluster like any aggregation.
    """
    stream = read_landing(spark, landing, ORDER_LINES, max_files_per_trigger)
    counts = (stream.withColumn("status", status_of("order_status"))
              .where(F.col("status").isNotNull())
              .select("shop_id", "status", "order_id")
              .dropDuplicates(["shop_id", "status", "order_id"])
              .groupBy("shop_id", "status").agg(F.count(F.lit(1)).alias("orders")))
    sink = _upsert_sink(os.path.join(out, "status_counts"), ["shop_id", "status"], ["shop_id"],
                        STATUS_SCHEMA)
    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", _checkpoint(checkpoints, "status_counts"))
            .trigger(availableNow=True).start())


def late_file_alerts(spark: SparkSession, landing: str, out: str, checkpoints: str, min_delay_days: int = 5,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One alert per income file landing `min_delay_days` or more after its earliest payout day.

    Per-file state (earliest day, arrival, rows) is updated as rows arrive;
    alerts are upserted by file, so a file is alerted once however often a
    batch is replayed.
    """
    stream = read_landing(spark, landing, SETTLEMENT_ROWS, max_files_per_trigger)
    per_file = (stream.groupBy("source_file", "shop_id")
                .agg(F.min("settlement_date").alias("day"), F.min("landed_at").alias("landed_at"),
                     F.count(F.lit(1)).alias("rows")))
    delay = F.date_diff(F.to_date("landed_at"), F.col("day"))
    alerts = per_file.where(delay >= min_delay_days).withColumn("alert_day", F.to_date("landed_at"))
    sink = _upsert_sink(os.path.join(out, "late_file_alerts"), ["source_file"], ["alert_day"],
                        ALERT_SCHEMA)
    return (alerts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", _checkpoint(checkpoints, "late_file_alerts"))
            .trigger(availableNow=True).start())


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a streaming job's output table, columns in their declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
