"""The live jobs as they run: each starts all of its queries and keeps them going until stopped.

A job reads a folder to which new log files are added. Its outputs go to folders
under `out`, its progress and state to `out`/_checkpoints, so a job started again
with the same `out` goes on where it stopped, without losing or repeating a line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.session import use_utc
from eventide.sources.text_lines import read_text_lines, stream_text_lines
from eventide.sources.vessel_reports import REPORT_SCHEMA
from eventide.streaming import lines as line_jobs
from eventide.streaming.late import report_late_rows
from eventide.streaming.runner import trigger_options
from eventide.streaming.vessels import start_clean_tracks

#: Seconds between reports of late rows while a job runs.
REPORT_EVERY_S = 60


def line_source(spark: SparkSession, folder: str, schema: str | None = None, max_files: int | None = None):
    """(stream, reader) of log lines: text files, or Parquet files with the given schema (line_no, value)."""
    if schema is None:
        return stream_text_lines(spark, folder, max_files, "\n"), lambda files: read_text_lines(spark, files, "\n")
    stream = spark.readStream.schema(schema)
    if max_files is not None:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(folder), lambda files: spark.read.schema(schema).parquet(*files)


def keep_running(queries: Sequence[StreamingQuery], now_and_then: Callable[[], object] | None = None,
                 every_s: float = REPORT_EVERY_S) -> None:
    """Wait until all queries have ended. If one fails, the others are stopped and its error is raised."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(every_s / len(queries))
            if now_and_then is not None:
                now_and_then()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_hot_items(spark: SparkSession, folder: str, out: str, delay: str = "0 seconds", n: int = 5, tz: str = "UTC",
                  once: bool = False, schema: str | None = None, max_files: int | None = None) -> None:
    """The hot-items program: rankings/ and reports/ (one leaderboard text per window, when it closes), rejects/, late/.

    `once` handles the files that are there and ends, instead of waiting for more.
    """
    use_utc(spark)
    stream, reader = line_source(spark, folder, schema, max_files)
    trigger, progress = trigger_options(available_now=once), f"{out}/_checkpoints"
    ranking = line_jobs.start_hot_items(stream, f"{out}/rankings", f"{progress}/rankings", delay, n, trigger, reports_path=f"{out}/reports", tz=tz)
    rejects = line_jobs.start_line_rejects(stream, f"{out}/rejects", f"{progress}/rejects", trigger)
    keep_running([ranking, rejects], lambda: report_late_rows(spark, f"{progress}/rankings", f"{out}/late", reader))


def run_page_views(spark: SparkSession, folder: str, out: str, delay: str = "0 seconds", once: bool = False,
                   schema: str | None = None, max_files: int | None = None) -> None:
    """The page-view program: hourly/ (site-wide views, each hour when it closes), rejects/ and late/."""
    use_utc(spark)
    stream, reader = line_source(spark, folder, schema, max_files)
    trigger, progress = trigger_options(available_now=once), f"{out}/_checkpoints"
    hourly = line_jobs.start_page_views(stream, f"{out}/hourly", f"{progress}/hourly", delay, trigger)
    rejects = line_jobs.start_line_rejects(stream, f"{out}/rejects", f"{progress}/rejects", trigger)
    keep_running([hourly, rejects], lambda: report_late_rows(spark, f"{progress}/hourly", f"{out}/late", reader, 3_600_000, 1, own_watermark=False))


def run_clean_tracks(spark: SparkSession, folder: str, out: str, once: bool = False, max_files: int | None = None) -> None:
    """The track cleaner: accepted/, tracks/ (text files per vessel), positions/ and rejects/, from Parquet files of reports."""
    use_utc(spark)
    stream = spark.readStream.schema(REPORT_SCHEMA)
    reports: DataFrame = (stream if max_files is None else stream.option("maxFilesPerTrigger", max_files)).parquet(folder)
    keep_running([start_clean_tracks(reports, f"{out}/accepted", f"{out}/_checkpoints/accepted", f"{out}/tracks", f"{out}/positions",
                                     f"{out}/rejects", trigger_options(available_now=once))])
