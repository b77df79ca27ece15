"""The command line runs the incremental refresh and is idempotent."""

from __future__ import annotations

import os
import subprocess
import sys

from shopledger.__main__ import main
from shopledger.plans import ledger


def test_refresh_twice_processes_files_once(spark, sf0001, tmp_path, capsys):
    state = str(tmp_path / "state")
    assert main(["refresh", "--exports", sf0001, "--state", state]) == 0
    first = capsys.readouterr().out
    assert main(["refresh", "--exports", sf0001, "--state", state]) == 0
    second = capsys.readouterr().out
    assert not first.startswith("0 ") and second.startswith("0 ")
    rows = ledger.read_ledger(spark, str(tmp_path / "state" / "ledger"))
    dated = rows.where("settlement_date IS NOT NULL")
    assert dated.count() == dated.select("shop_id", "settlement_date").distinct().count()


def test_submitted_master_is_kept():
    code = "from shopledger.session import job_session; print('master', job_session().sparkContext.master)"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.ui.enabled=false pyspark-shell"}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "master local[3]" in out.stdout
