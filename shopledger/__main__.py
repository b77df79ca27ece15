"""Command line for the scheduled jobs.

    spark-submit --master yarn --py-files shopledger.zip shopledger/__main__.py daily --exports /data/exports --out /data/reports/1
    python -m shopledger reports --exports /data/exports --out /data/reports/run-1
    python -m shopledger workbook --income income.xlsx --orders orders.xlsx --shop 12 --costs /data/exports/unit_costs.parquet --out /data/reports/uploads --ledger /data/ledger
    python -m shopledger refresh --exports /data/exports --state /data/ledger
    python -m shopledger land    --exports /data/exports --out /data/landed

Jobs run on the master that they are submitted to; plain `python` runs them on this machine.
"""

from __future__ import annotations

import argparse

from shopledger.plans import jobs, workbooks
from shopledger.plans.incremental import LedgerRefresh
from shopledger.plans.reports import Inputs
from shopledger.schema import UNIT_COSTS
from shopledger.session import job_session
from shopledger.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopledger", description="Marketplace settlement reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("daily", "every shop's daily profit and loss with its side tables"),
                       ("reports", "one report per settlement workbook, appended to the ledger"),
                       ("land", "typed income and order-line tables with quarantine")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--exports", required=True, help="folder holding the export tables")
        p.add_argument("--out", required=True, help="output folder; only reports may run again into an existing one")
        if name == "reports":
            p.add_argument("--ledger", help="ledger to append to (default: a folder in --out)")
            p.add_argument("--rate", type=float, help="commission percent for all shops in this run")
    p = sub.add_parser("refresh", help="merge newly landed income files into the ledger")
    p.add_argument("--exports", required=True)
    p.add_argument("--state", required=True, help="folder holding the ledger and the processed-file log")
    p = sub.add_parser("workbook", help="report two uploaded workbooks and append the report to a ledger")
    p.add_argument("--income", required=True, help="settlement workbook (.xlsx)")
    p.add_argument("--orders", required=True, help="order workbook (.xlsx)")
    p.add_argument("--shop", required=True, type=int, help="id of the shop that the workbooks belong to")
    p.add_argument("--costs", required=True, help="unit-cost table (Parquet)")
    p.add_argument("--rate", type=float, help="commission percent of this report")
    p.add_argument("--out", required=True, help="folder of the report tables, shared by runs")
    p.add_argument("--ledger", required=True, help="ledger to append to; created if it does not exist")
    args = parser.parse_args(argv)

    spark = job_session()
    if args.command == "daily":
        rows = jobs.all_shops_daily_report_job(spark, args.exports, args.out).count()
        print(f"{rows} shop days written to {args.out}")
    elif args.command == "reports":
        rows = jobs.settlement_report_job(spark, args.exports, args.out, args.ledger, args.rate).count()
        print(f"{rows} workbook reports written to {args.out}")
    elif args.command == "land":
        inp = Inputs(spark, args.exports)
        income = jobs.land_income(inp.income, args.out).count()
        lines = jobs.land_order_lines(inp.lines, args.out).count()
        print(f"{income} income rows and {lines} order lines landed in {args.out}")
    elif args.command == "workbook":
        upload = workbooks.upload_of_files(spark, args.income, args.orders, args.shop, args.rate)
        workbooks.report_uploads(upload, tables.read_table(spark, args.costs, UNIT_COSTS), args.out, args.ledger)
        print(f"report of shop {args.shop} is in {args.ledger}, unless its workbooks were set aside in {args.out}")
    else:
        inp = Inputs(spark, args.exports)
        state = LedgerRefresh(spark, args.state)
        state.start_from(inp.ledger)
        files = state.run(inp.income, inp.lines, inp.unit_costs, inp.shop_rates())
        print(f"{files} new income files merged into {state.ledger_path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
