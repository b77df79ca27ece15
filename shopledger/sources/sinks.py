"""Writers of the job outputs: partitioned Parquet tables.

Appends never touch existing files. Replacing data is done per partition
(dynamic partition overwrite), so a run rewrites only the partitions it
produced and a re-run of the same input leaves the same table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _writer(df: DataFrame, partition_by: Sequence[str]):
    if partition_by:
        # Rebalance on the partition columns: few files per partition, and
        # adaptive execution splits a hot partition over several tasks.
        df = df.hint("rebalance", *partition_by)
        return df.write.partitionBy(*partition_by)
    return df.write


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the table at `path`, creating it if needed; earlier files stay as they are."""
    _writer(df, partition_by).mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`; all other partitions stay."""
    _writer(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table at `path` (the path must not hold one yet)."""
    _writer(df, partition_by).mode("errorifexists").parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from `like`, with its exact column types.

    Partition values are stored as folder names; reading with the writer's
    schema keeps e.g. a bigint shop id from coming back as int.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling step created itself moments before.

    Its `_SUCCESS` mark goes first: a copy that a stop leaves half deleted
    then no longer counts as whole, and `finish_swaps` passes it over.
    """
    file = spark._jvm.org.apache.hadoop.fs.Path
    fs = file(path).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(file(f"{path}/_SUCCESS"), False)
    fs.delete(file(path), True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _swap(spark: SparkSession, staged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of `staged` in the table at `path`, so that a stop at any point loses nothing.

    The new partitions are first written whole to `<path>_swaps`. If the run
    stops while they replace the old ones, `finish_swaps` repeats the step
    from that copy. It is removed once the table is complete.
    """
    staging = f"{path}_swaps/{uuid.uuid4().hex}"
    write_table(staged, staging, partition_by)
    overwrite_partitions(spark.read.schema(staged.schema).parquet(staging).select(*staged.columns), path, partition_by)
    _remove_staging(spark, staging)


def finish_swaps(spark: SparkSession, path: str, partition_by: Sequence[str], schema: T.StructType) -> None:
    """Complete what an earlier run had staged for the table at `path` when it stopped.

    Call it before reading the table and before adding rows to it: a copy put
    in place later would replace what was added since. Copies that were not
    written whole are passed over: the table was not touched yet. Copies put in place are
    marked, not removed, as another run made them.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{path}_swaps")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return
    file = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(root):
        staging = status.getPath().toString()
        if fs.exists(file(f"{staging}/_SUCCESS")) and not fs.exists(file(f"{staging}/_IN_PLACE")):
            staged = spark.read.schema(schema).parquet(staging).select(*schema.names)
            overwrite_partitions(staged, path, partition_by)
            fs.create(file(f"{staging}/_IN_PLACE")).close()


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                  partition_by: Sequence[str], schema: T.StructType) -> None:
    """Insert or replace rows by `keys`, rewriting only the partitions the updates touch.

    The updates are written down first, so that a streaming micro-batch is
    computed once. Applying the same updates twice gives the same table, and
    a stop at any point is made good by the next call.
    """
    finish_swaps(spark, path, partition_by, schema)
    batch = f"{path}_updates/{uuid.uuid4().hex}"
    write_table(updates.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), batch)
    updates = spark.read.schema(schema).parquet(batch)
    merged = updates
    if table_exists(spark, path):
        current = spark.read.schema(schema).parquet(path)
        touched = updates.select(*partition_by).distinct()
        kept = (current.join(touched, list(partition_by), "left_semi")
                .join(updates.select(*keys), list(keys), "left_anti"))
        merged = updates.unionByName(kept.select(*schema.names))
    _swap(spark, merged, path, partition_by)
    _remove_staging(spark, batch)


def swap_in_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of `df`, which may be computed from the same table, in the table at `path`."""
    _swap(spark, df, path, partition_by)
