"""Command line: run a job over a tables folder and show or save its result.

    python -m brigade list
    python -m brigade show serving_station_view /data/kitchen
    python -m brigade save kitchen_workload /data/kitchen /out/kitchen_workload --format parquet
    python -m brigade show speed_window_summaries /data/kitchen --set limit=2000 --set size=100
    python -m brigade prepare /data/kitchen /data/kitchen/processed/order_items --overwrite
    python -m brigade prepare-exports /out/order_items --orders r1=r1_orders.csv --prices r1=r1_prices.csv
    python -m brigade publish /data/kitchen /out/events
    python -m brigade archive /data/kitchen /out/archive /out/archive_checkpoint
    python -m brigade layout /data/kitchen /out/stages
"""

import argparse
import sys

from brigade.jobs import JOBS
from brigade.plans import events, layout, prepare
from brigade.session import build_session
from brigade.sources.tables import stream_table
from brigade.streaming.events import start_archive


def named(text: str) -> tuple[str, str]:
    """``name=value`` as a pair."""
    name, sign, value = text.partition("=")
    if not (name and sign):
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, value


def parameter(text: str) -> tuple[str, int | str]:
    """A job's parameter; whole numbers are read as such."""
    name, value = named(text)
    return name, int(value) if value.isdecimal() else value


def print_dropped(report) -> None:
    for row in report.orderBy("restaurant_id").toLocalIterator():
        print(f"{row['restaurant_id']}\t{row['bad_date_lines']} lines dropped for an unusable order time")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="brigade", description="Kitchen-workload jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    show = sub.add_parser("show", help="print a job's result")
    show.add_argument("job")
    show.add_argument("tables")
    show.add_argument("--rows", type=int, default=50)
    save = sub.add_parser("save", help="write a job's result")
    save.add_argument("job")
    save.add_argument("tables")
    save.add_argument("output")
    save.add_argument("--format", default="parquet")
    save.add_argument("--overwrite", action="store_true")
    for command in (show, save):
        command.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    prep = sub.add_parser("prepare", help="build the prepared table, partitioned by month")
    prep.add_argument("tables")
    prep.add_argument("output")
    prep.add_argument("--overwrite", action="store_true")
    exports = sub.add_parser("prepare-exports", help="build the prepared table from CSV exports")
    exports.add_argument("output")
    exports.add_argument("--orders", type=named, action="append", required=True, metavar="RESTAURANT=PATH")
    exports.add_argument("--prices", type=named, action="append", required=True, metavar="RESTAURANT=PATH")
    exports.add_argument("--single-line", action="store_true", help="no field holds a line break, so files can be read in splits")
    exports.add_argument("--overwrite", action="store_true")
    publish = sub.add_parser("publish", help="write order events as JSON lines, one folder per restaurant")
    publish.add_argument("tables")
    publish.add_argument("output")
    archive = sub.add_parser("archive", help="append the event stream's new records to an archive")
    archive.add_argument("tables")
    archive.add_argument("output")
    archive.add_argument("checkpoint")
    stages = sub.add_parser("layout", help="write every stage's outputs under one folder")
    stages.add_argument("tables")
    stages.add_argument("output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = build_session()
    if args.command in ("prepare", "prepare-exports"):
        mode = "overwrite" if args.overwrite else "errorifexists"
        if args.command == "prepare":
            report = prepare.run_prepare(spark, args.tables, args.output, mode=mode)
        else:
            report = prepare.run_prepare_exports(
                spark, dict(args.orders), dict(args.prices), args.output, mode=mode, multi_line=not args.single_line
            )
        print_dropped(report)
        return 0
    if args.command == "publish":
        counts = events.publish_events(events.publish_order_events(spark, args.tables), args.output)
        print(f"{counts['published']} published, {counts['failed']} failed")
        return 0
    if args.command == "archive":
        start_archive(stream_table(spark, args.tables, "order_events"), args.output, args.checkpoint)
        return 0
    if args.command == "layout":
        layout.write_stage_outputs(spark, args.tables, args.output).show(truncate=False)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m brigade list'")
    result = JOBS[args.job](spark, args.tables, **dict(args.set))
    if args.command == "show":
        result.show(args.rows, truncate=False)
    else:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
