"""Batch jobs: their results equal the SQL statements, and their side tables are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopledger.plans import checks, jobs, jobs_sql, reports
from shopledger.sources import sinks
from tests.compare import assert_same_rows, duck

CASES = [
    ("income_ingest", ()),
    ("order_lines_ingest", ()),
    ("report_tables_write", ()),
    ("settlement_report_job", ("commission",)),
    ("all_shops_daily_report_job", ("commission",)),
]
IDS = [c[0] for c in CASES]


# The report jobs write one partition per shop and report day, so they run on
# the smallest tables; the landing jobs also run on the odd rows.
@pytest.mark.parametrize("name,float_cols", CASES, ids=IDS)
def test_small_tables(spark, sf0001, name, float_cols):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same_rows(df, duck(sf0001), getattr(jobs_sql, name.upper()), float_cols)


@pytest.mark.parametrize("name,float_cols", CASES[:2], ids=IDS[:2])
def test_odd_rows(spark, odd, name, float_cols):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck(odd), getattr(jobs_sql, name.upper()), float_cols)


def test_daily_job_writes_side_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    pnl = jobs.all_shops_daily_report_job(spark, sf0001, out)
    assert pnl.count() > 0
    for name in ("order_detail", "sku_ledger", "status_distribution", "province_distribution",
                 "buyer_order_counts", "top_buyers", "fee_breakdown", "profit_and_loss", "unit_cost_quarantine"):
        assert os.path.isdir(os.path.join(out, name)), name
    quarantined = spark.read.parquet(os.path.join(out, "unit_cost_quarantine")).count()
    assert quarantined == checks.invalid_unit_costs(spark, sf0001).count()


def test_report_job_appends_one_ledger_row_per_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    pnl = jobs.settlement_report_job(spark, sf0001, out)
    ledger = os.path.join(out, "ledger")
    assert spark.read.parquet(ledger).count() == pnl.count()
    quarantine = spark.read.parquet(os.path.join(out, "income_quarantine"))
    assert quarantine.where("reason IS NULL").count() == 0


def _exports_of(spark, source, target, condition):
    """A copy of an exports folder whose income holds only the rows of `condition`."""
    for name in ("settlement_rows", "order_lines", "unit_costs", "shops", "ledger_history"):
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        (df.where(condition) if name == "settlement_rows" else df).write.parquet(os.path.join(target, f"{name}.parquet"))
    return str(target)


def test_report_runs_share_outputs_and_ledger(spark, sf0001, tmp_path):
    income = spark.read.parquet(os.path.join(sf0001, "settlement_rows.parquet")).where("row_level = 'Order'")
    files = [r[0] for r in income.groupBy("source_file").agg({"settlement_date": "min"}).orderBy("min(settlement_date)")
             .limit(40).collect()]
    one = _exports_of(spark, sf0001, str(tmp_path / "one"), f"source_file = '{files[0]}'")
    two = _exports_of(spark, sf0001, str(tmp_path / "two"), f"source_file = '{files[-1]}'")
    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    for folder in (one, two, two):
        jobs.settlement_report_job(spark, folder, out, ledger)
    assert spark.read.parquet(ledger).count() == 3
    tables = spark.read.parquet(os.path.join(out, "order_detail"))
    assert {r[0] for r in tables.select("source_file").distinct().collect()} == {files[0], files[-1]}
    assert tables.where(f"source_file = '{files[-1]}'").groupBy("source_row", "sku").count().count() > 0


def test_swap_survives_a_stop(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", 30)], "k int, p string, v int")
    sinks.upsert_by_key(spark, rows, path, ["k"], ["p"], rows.schema)

    def stop(df, target, partition_by):
        # The stop comes after the old partition is gone and before the new one is there.
        part = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/p=a")
        part.getFileSystem(spark._jsc.hadoopConfiguration()).delete(part, True)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.upsert_by_key(spark, rows.where("k = 1").withColumn("v", F.lit(11)), path, ["k"], ["p"], rows.schema)
    assert spark.read.parquet(path).count() == 1
    sinks.upsert_by_key(spark, rows.where("k = 3"), path, ["k"], ["p"], rows.schema)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "v").collect()) == [
        (1, "a", 11), (2, "a", 20), (3, "b", 30)]


def test_unusable_costs_are_set_aside(spark, odd, tmp_path):
    reports.unit_cost_table(spark, odd, str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert aside.count() == checks.invalid_unit_costs(spark, odd).count() > 0
    assert {r[0] for r in aside.select("reason").distinct().collect()} <= {"negative", "null", "conflict"}
