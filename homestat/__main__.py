"""Command line: run the analysis or the feed exports over a folder of tables.

    python -m homestat analyze <tables> <out>
    python -m homestat export <tables> <out> --kind sold --month 2026-02
    python -m homestat backfill <tables> <out> --kind listing
    python -m homestat stream <page-folder> <out> [--glob '*.parquet'] [--continuous]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="homestat")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("analyze", help="run every analysis stage and report")
    a.add_argument("tables")
    a.add_argument("out")
    a.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for name in ("export", "backfill"):
        e = sub.add_parser(name, help=f"{name} monthly exports from stored feed pages")
        e.add_argument("tables")
        e.add_argument("out")
        e.add_argument("--kind", default="sold", choices=["sold", "listing"])
        e.add_argument("--format", default="csv", choices=["parquet", "csv"])
        e.add_argument("--replace", action="store_true", help="allow writing into a folder made elsewhere")
        if name == "export":
            e.add_argument("--month", required=True)
    s = sub.add_parser("stream", help="export feed pages continuously as page files arrive")
    s.add_argument("pages")
    s.add_argument("out")
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"homestat-{args.command}")
             .config("spark.ui.enabled", "true" if args.ui else "false")
             .getOrCreate())
    if args.command == "analyze":
        from homestat.plans.market_run import run_market_analysis
        run_market_analysis(spark, args.tables, args.out, fmt=args.format).show(truncate=False)
    elif args.command in ("export", "backfill"):
        from homestat.sources import exports
        from homestat.sources.tables import read_table
        pages = read_table(spark, args.tables, "feed_pages")
        if args.command == "export":
            report = exports.export_month(spark, pages, args.kind, args.month, args.out, args.format, args.replace)
        else:
            report = exports.backfill(spark, pages, args.kind, args.out, args.format, args.replace)
        for month, rows in sorted(report.rows_per_month.items()):
            print(f"{month}\t{rows} rows")
        report.skipped.show(truncate=False)
    else:
        from homestat.streaming import feed_stream
        feed_stream.start(spark, args.pages, args.out, args.glob, available_now=not args.continuous) \
            .awaitTermination()


if __name__ == "__main__":
    main()
