"""Readers for the seller exports stored as Parquet.

Every table is read with its declared schema, so a missing or retyped column
fails at read time with one message that lists every problem, instead of at
first use deep inside a plan. Only metadata (the file footers) is touched by
the check; the data itself is read lazily, so filters and column pruning still
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source does not carry the columns and types the jobs need."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(found: T.StructType, wanted: T.StructType, label: str) -> None:
    """Raise SchemaMismatch naming every missing or retyped column."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name!r}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name!r} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


# Checks already passed, by (path, modification time, length, wanted schema): an
# unchanged export is not re-checked when a job reads it again.
_CHECKED: set[tuple] = set()


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath)
    return path, status.getModificationTime(), status.getLen()


def read_table(spark: SparkSession, path: str, schema: T.StructType, label: str | None = None,
               validate: bool = True) -> DataFrame:
    """Read Parquet at `path` with a declared schema, after checking the file's own schema."""
    if validate:
        key = (*_fingerprint(spark, path), schema.json())
        if key not in _CHECKED:
            check_schema(spark.read.parquet(path).schema, schema, label or path)
            _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def read_export(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read one of the known exports (settlement_rows, order_lines, ...) from `folder`."""
    return read_table(spark, table_path(folder, name), TABLE_SCHEMAS[name], name, validate)


def settlement_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "settlement_rows")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "order_lines")


def unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "unit_costs")


def shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "shops")


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "ledger_history")
