"""Command line: list the analyses, run one over a folder of raw tables, or import an exported table into it.

    python -m tablecraft list
    python -m tablecraft run loyalty_total_spend --root /data/raw --show 20
    python -m tablecraft run loyalty_total_spend --root /data/raw --out /data/results/total_spend
    python -m tablecraft import layoffs --csv /exports/layoffs --root /data/raw
    python -m tablecraft report --root /data/raw --out /data/results/2024-06-01
"""

from __future__ import annotations

import argparse

from tablecraft.catalog import DESCRIPTIONS, JOBS
from tablecraft.plans.reports import write_reports
from tablecraft.schemas import RAW_TABLES
from tablecraft.session import command_line_session
from tablecraft.sources import read_export, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablecraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    report = sub.add_parser("report", help="clean once and write every report")
    report.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    report.add_argument("--out", required=True, help="new folder for the cleaned tables and the reports")
    report.add_argument("--only", help="comma-separated report names")
    load = sub.add_parser("import", help="import exported CSV files as a raw table")
    load.add_argument("table", choices=sorted(RAW_TABLES))
    load.add_argument("--csv", required=True, help="CSV file, or folder of them, with headers")
    load.add_argument("--root", required=True, help="folder for <table>.parquet, which must not exist yet")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}\t{DESCRIPTIONS.get(name, '')}")
        return

    spark = command_line_session()
    if args.command == "import":
        table = write_table(read_export(spark, args.csv, args.table), args.table, f"{args.root.rstrip('/')}/{args.table}.parquet")
        print(f"{args.table}\t{table.count()} rows")
        return
    if args.command == "report":
        names = args.only.split(",") if args.only else None
        for name, folder in write_reports(spark, args.root, args.out, names).items():
            print(f"{name}\t{folder}")
        return
    result = JOBS[args.name](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
