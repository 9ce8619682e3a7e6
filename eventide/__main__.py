"""Command line: run one of the whole jobs.

    python -m eventide hot-items     --lines  <behavior_lines.parquet> --out <folder> [--lines-format text]
    python -m eventide page-views    --lines  <behavior_lines.parquet> --out <folder>
    python -m eventide clean-tracks  --reports <vessel_reports.parquet> --out <folder>
    python -m eventide click-cap     --clicks <ad_clicks.parquet> --out <folder> [--cap 100]
    python -m eventide publish       --lines  <behavior_lines.parquet> --topic testTopic
                                     (--bootstrap-servers host:port | --format parquet --out <folder>)

Live jobs watch a folder for new files until they are stopped, or with --once end
when all files are read. Started again with the same --out, they go on:

    python -m eventide live-hot-items    --folder <folder of text files> --out <folder> [--delay "10 seconds"] [--once]
    python -m eventide live-page-views   --folder <folder of text files> --out <folder> [--delay "10 seconds"] [--once]
    python -m eventide live-clean-tracks --folder <folder of Parquet files> --out <folder> [--once]

The session comes from spark-submit or the environment; it must name a shared
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventide.plans import jobs
from eventide.session import recommended_conf
from eventide.streaming import live


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, source in (("hot-items", "lines"), ("page-views", "lines"), ("clean-tracks", "reports"),
                         ("click-cap", "clicks"), ("publish", "lines")):
        p = sub.add_parser(name)
        p.add_argument(f"--{source}", required=True)
        p.add_argument("--out", required=name != "publish")
        if name in ("hot-items", "page-views"):
            p.add_argument("--lines-format", choices=["parquet", "text"], default="parquet")
        if name == "click-cap":
            p.add_argument("--cap", type=int, default=100)
        if name == "publish":
            p.add_argument("--topic", default="testTopic")
            p.add_argument("--bootstrap-servers")
            p.add_argument("--format", default="kafka")
    for name in ("live-hot-items", "live-page-views", "live-clean-tracks"):
        p = sub.add_parser(name)
        p.add_argument("--folder", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--once", action="store_true")
        if name != "live-clean-tracks":
            p.add_argument("--delay", default="0 seconds")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"eventide-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.job == "hot-items":
        jobs.run_hot_items_job(spark, args.lines, args.out, fmt=args.lines_format)
    elif args.job == "page-views":
        jobs.run_page_views_job(spark, args.lines, args.out, fmt=args.lines_format)
    elif args.job == "clean-tracks":
        jobs.run_track_cleaner_job(spark, args.reports, args.out)
    elif args.job == "click-cap":
        jobs.run_click_cap_job(spark, args.clicks, args.out, args.cap)
    elif args.job == "live-hot-items":
        live.run_hot_items(spark, args.folder, args.out, args.delay, once=args.once)
    elif args.job == "live-page-views":
        live.run_page_views(spark, args.folder, args.out, args.delay, once=args.once)
    elif args.job == "live-clean-tracks":
        live.run_clean_tracks(spark, args.folder, args.out, once=args.once)
    else:
        jobs.publish_lines_job(spark, args.lines, args.topic, args.bootstrap_servers, args.format, args.out)


if __name__ == "__main__":
    main()
