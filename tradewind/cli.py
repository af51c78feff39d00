"""Command line: one report, or all eight, from an input location into an output folder.

    python -m tradewind.cli report q8 --input DIR --output DIR
    python -m tradewind.cli all --input DIR --output BASE [--country C --year Y --flow F]
    python -m tradewind.cli stream --landing DIR --output BASE --checkpoint DIR [--once]

The input is a folder, file or glob of delivered text files, or with
``--input-format parquet`` a table of lines (file_name, byte_offset, value).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import reports as R
from tradewind.plans.batch import REPORT_COLUMNS, REPORT_KEYS, reports_from_trades, run_all_reports, with_line
from tradewind.session import build_session, checkpoint_root
from tradewind.sinks.text import write_report
from tradewind.sources.trades import trades_from_lines
from tradewind.streaming.reports import run_until_caught_up, start_all_reports


def read_lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.text(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradewind", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "all"):
        p = sub.add_parser(name)
        if name == "report":
            p.add_argument("report", choices=sorted(REPORT_KEYS))
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--input-format", choices=("text", "parquet"), default="text")
        p.add_argument("--country", default=R.DEFAULT_COUNTRY)
        p.add_argument("--year", default=R.DEFAULT_YEAR)
        p.add_argument("--flow", default=R.DEFAULT_FLOW)
    stream = sub.add_parser("stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--max-files", type=int, help="files read per batch; all that have landed by default")
    stream.add_argument("--country", default=R.DEFAULT_COUNTRY)
    stream.add_argument("--year", default=R.DEFAULT_YEAR)
    stream.add_argument("--flow", default=R.DEFAULT_FLOW)
    args = parser.parse_args(argv)

    spark = build_session()
    checkpoint_root(spark)
    if args.command == "stream":
        query = start_all_reports(
            spark, args.landing, args.output, args.checkpoint, args.country, args.year, args.flow,
            available_now=args.once, max_files_per_trigger=args.max_files,
        )
        run_until_caught_up(query)
        return 0
    trades = trades_from_lines(read_lines(spark, args.input, args.input_format), REPORT_COLUMNS)
    if args.command == "all":
        run_all_reports(spark, trades, args.output, args.country, args.year, args.flow, echo=print)
    else:
        report = reports_from_trades(trades, args.country, args.year, args.flow)[args.report]
        write_report(with_line(args.report, report), REPORT_KEYS[args.report], args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
