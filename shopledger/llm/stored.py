"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopledger.session import run_folder

# With this setting Spark deletes a query's shuffle files when the query ends, not when its driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows go to Python in batches of 10,000 by default. Of long texts these take many times this size, in Spark and in Python.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SETTINGS = {FREE_SHUFFLES: "true", BATCH_BYTES: "8m"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new Parquet folder under `spark.checkpoint.dir` and read it back.

    Later steps then neither repeat the work nor depend on an executor's
    local disk, and Spark plans their joins with the table's true size. The
    shuffle files behind the table are freed as soon as it is written, and
    Python gets its rows in small batches.
    """
    path = run_folder(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = {k: conf.get(k) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            conf.set(k, v)
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            conf.set(k, v)
    return df.sparkSession.read.schema(df.schema).parquet(path)
