"""The ledger table keeps every row, whatever the order of stops, appends and merges. All figures are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from shopledger.plans import ledger
from shopledger.schema import LEDGER
from shopledger.sources import sinks

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3)]


def _rows(spark, *rows):
    """Ledger rows from (shop_id, day number, profit)."""
    written = dt.datetime(2025, 3, 9)
    base = {f.name: 0 for f in LEDGER.fields} | {"commission": 0.0, "written_at": written}
    return spark.createDataFrame([base | {"shop_id": s, "settlement_date": DAYS[d], "profit": p} for s, d, p in rows], LEDGER)


def _profits(spark, path):
    return sorted((r["shop_id"], r["settlement_date"].day, r["profit"]) for r in ledger.read_ledger(spark, path).collect())


def _stops(when, spark):
    """A stand-in for replacing partitions that stops before, between or after the replacements."""
    replace = sinks.overwrite_partitions

    def stop(df, path, partition_by):
        if when == "between":
            replace(df.where(df["settlement_date"] == DAYS[0]), path, partition_by)
        if when == "after":
            replace(df, path, partition_by)
        raise KeyboardInterrupt
    return stop


@pytest.mark.parametrize("when", ["before", "between", "after"])
def test_rows_appended_after_a_stopped_merge_stay(spark, tmp_path, monkeypatch, when):
    path = str(tmp_path / "ledger")
    ledger.begin_ledger(_rows(spark, (1, 0, 1), (1, 1, 2), (2, 1, 3)), path)
    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", _stops(when, spark))
        with pytest.raises(KeyboardInterrupt):
            ledger.merge_into_ledger(spark, _rows(spark, (1, 0, 10), (1, 1, 20)), path, "stopped")
    ledger.append_to_ledger(_rows(spark, (3, 0, 30), (3, 2, 33)), path, "appended")
    assert _profits(spark, path) == [(1, 1, 10), (1, 2, 20), (2, 2, 3), (3, 1, 30), (3, 3, 33)]
    ledger.merge_into_ledger(spark, _rows(spark, (4, 0, 40)), path, "merged")
    assert _profits(spark, path) == [(1, 1, 10), (1, 2, 20), (2, 2, 3), (3, 1, 30), (3, 3, 33), (4, 1, 40)]


def test_a_stopped_start_is_completed(spark, tmp_path, monkeypatch):
    path, history = str(tmp_path / "ledger"), _rows(spark, (1, 0, 1), (1, 1, 2))
    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", _stops("between", spark))
        with pytest.raises(KeyboardInterrupt):
            ledger.begin_ledger(history, path)
    for _ in range(2):
        ledger.begin_ledger(history, path)
    assert _profits(spark, path) == [(1, 1, 1), (1, 2, 2)]


def test_a_half_deleted_copy_is_not_put_in_place(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ledger")
    ledger.begin_ledger(_rows(spark, (1, 0, 1)), path)
    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", _stops("after", spark))
        with pytest.raises(KeyboardInterrupt):
            ledger.merge_into_ledger(spark, _rows(spark, (1, 0, 5)), path, "stopped")
    file = spark._jvm.org.apache.hadoop.fs.Path
    fs = file(path).getFileSystem(spark._jsc.hadoopConfiguration())
    copy, = fs.listStatus(file(f"{path}_swaps"))
    fs.delete(file(f"{copy.getPath().toString()}/_SUCCESS"), False)
    ledger.append_to_ledger(_rows(spark, (2, 0, 2)), path, "appended")
    ledger.merge_into_ledger(spark, _rows(spark, (3, 1, 3)), path, "merged")
    assert _profits(spark, path) == [(1, 1, 5), (2, 1, 2), (3, 2, 3)]
