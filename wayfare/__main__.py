"""Command line: run a named query, a monthly run or a backfill.

    python -m wayfare list
    python -m wayfare run trend_dashboard_all --tables /data/arrivals [--out /data/out/trends]
    python -m wayfare monthly --tables /data/arrivals --root /data/warehouse --year 2016 --month 4
    python -m wayfare backfill --tables /data/arrivals --root /data/warehouse
    python -m wayfare stream clean --landing /data/landing --out /data/fact --checkpoint /data/ckpt/fact

``--tables`` is the folder holding arrivals.parquet and the four lookups.
Without ``--out`` a query's first rows are printed; with it the whole result
is written as Parquet (or ``--format csv`` / ``json``), replacing the folder.
``--explain`` prints the query's formatted physical plan instead.

``stream`` runs a streaming job over raw files landing in a folder: ``clean``
(fact rows), ``publish`` (documents) or ``trends`` (running dashboard
counts), both needing ``--tables`` for the lookups, ``dedupe`` (distinct raw
rows), ``daily`` (watermarked daily counts) or ``overstays`` (alerts for
travellers still here after their admitted-until date). It runs until stopped, or with ``--once`` processes what has landed and stops.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wayfare.plans import jobs, queries
from wayfare.session import build_session
from wayfare.sources.tables import Sources
from wayfare.streaming import arrivals as streams
from wayfare.streaming import overstays


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn)
        and fn.__module__ == queries.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wayfare")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run a named query")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--explain", action="store_true")
    monthly = sub.add_parser("monthly", help="clean, build, export and publish one filing month")
    monthly.add_argument("--tables", required=True)
    monthly.add_argument("--root", required=True)
    monthly.add_argument("--year", type=int, required=True)
    monthly.add_argument("--month", type=int, required=True)
    backfill = sub.add_parser("backfill", help="rebuild every filing period, resuming after a stop")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--root", required=True)
    backfill.add_argument("--periods-per-run", type=int, default=1)
    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("job", choices=["clean", "publish", "trends", "dedupe", "daily", "overstays"])
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--tables", help="folder of the lookup tables (publish)")
    stream.add_argument("--lateness", default="7 days")
    stream.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = build_session()
    if args.command == "run":
        if args.name not in query_names():
            parser.error(f"unknown query {args.name!r}; see 'python -m wayfare list'")
        df = getattr(queries, args.name)(spark, args.tables)
        if args.explain:
            df.explain("formatted")
        elif args.out:
            writer = df.write.mode("overwrite")
            if args.format == "csv":
                writer.option("header", True).csv(args.out)
            else:
                getattr(writer, args.format)(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "monthly":
        docs = jobs.monthly_batch_run(spark, Sources.from_folder(spark, args.tables), args.root, args.year, args.month)
        print(f"published {docs.count()} documents for {args.year}-{args.month:02d}")
    elif args.command == "stream":
        raw = streams.raw_arrival_stream(spark, args.landing)
        paths = streams.StreamPaths(args.out, args.checkpoint)
        if args.job == "clean":
            q = streams.clean_stream(raw, paths, once=args.once)
        elif args.job in ("publish", "trends"):
            if not args.tables:
                parser.error(f"stream {args.job} needs --tables for the lookups")
            lookups = Sources.from_folder(spark, args.tables)
            if args.job == "publish":
                q = streams.publish_stream(raw, lookups, paths, once=args.once)
            else:
                q = streams.trend_counts_stream(raw, lookups, paths, once=args.once)
        elif args.job == "dedupe":
            q = streams.dedupe_stream(raw, paths, once=args.once)
        elif args.job == "overstays":
            q = overstays.overstay_stream(raw, paths, once=args.once)
        else:
            q = streams.daily_counts_stream(raw, paths, args.lateness, once=args.once)
        if not args.once:
            q.awaitTermination()
    elif args.command == "backfill":
        report = jobs.backfill_year(spark, Sources.from_folder(spark, args.tables), args.root, args.periods_per_run)
        report.orderBy("period_year", "period_month").show(report.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
