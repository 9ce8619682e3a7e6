"""Whole jobs that read raw inputs and write their outputs.

Each runner takes input paths and an output folder, writes every output the
job promises, and can be rerun on the same input without duplicating
anything. Scratch data goes under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.operators import clicks, cleaning, tracks
from eventide.operators.traffic import hourly_totals, is_page_view
from eventide.plans.lines import labeled_stages_of
from eventide.plans.shop import hot_items_of, leaderboard_text
from eventide.session import use_utc
from eventide.sinks.tables import commit_once, replace_keys, upsert_latest, write_version
from eventide.sinks.topic import publish, topic_records
from eventide.sources.behavior_log import split_behavior_lines
from eventide.sources.text_lines import read_text_lines
from eventide.sources.vessel_reports import select_reports


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Behaviour log lines as (line_no, value).

    fmt 'parquet' reads a table that already has both columns. fmt 'text'
    reads raw text files, one row per line, numbering lines in file and
    split order (an increasing id, not a dense count) so that rejects can
    still be traced back and arrival order is kept.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("line_no", "value")
    # Lines end at '\n' only, so a stray carriage return stays in the value and is rejected.
    lines = read_text_lines(spark, path, line_sep="\n")
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "value")


def _window_day(col: str = "window_end_ms") -> F.Column:
    return utc_day((F.col(col) / 1000).cast("bigint") - 1)


def run_hot_items_job(spark: SparkSession, lines_path: str, out_dir: str, n: int = 5, tz: str = "UTC",
                      fmt: str = "parquet") -> None:
    """Parse the raw log, count sliding-window views, rank, and write:

    rejects/   invalid lines with line_no and reason
    stages/    JSON records of parsed events, window counts and rankings, by stage
    reports/   one leaderboard text per window
    rankings/  the top-n table, partitioned by window day; a rerun replaces a
               window's rows instead of adding to them

    Each is a versioned table: read the newest version with sinks.tables.read_latest.
    """
    use_utc(spark)
    events, rejects = split_behavior_lines(read_log_lines(spark, lines_path, fmt))
    events = events.persist()
    write_version(rejects, f"{out_dir}/rejects")
    write_version(labeled_stages_of(events, n), f"{out_dir}/stages", fmt="json", partition_by=["stage"])
    ranking = hot_items_of(events.filter(is_page_view()).select("item_id", "epoch_s"), n)
    ranking = ranking.withColumn("window_day", _window_day()).persist()
    replace_keys(leaderboard_text(ranking, tz), f"{out_dir}/reports", ["window_end_ms"])
    replace_keys(ranking, f"{out_dir}/rankings", ["window_end_ms"], partition_by=["window_day"])
    ranking.unpersist()
    events.unpersist()


def run_page_views_job(spark: SparkSession, lines_path: str, out_dir: str, fmt: str = "parquet") -> None:
    """Parse the raw log and write rejects/ and hourly/ (site-wide views per hour;
    a rerun replaces an hour), both versioned tables."""
    use_utc(spark)
    events, rejects = split_behavior_lines(read_log_lines(spark, lines_path, fmt))
    write_version(rejects, f"{out_dir}/rejects")
    hourly = hourly_totals(events.filter(is_page_view()).select("epoch_s"))
    replace_keys(hourly, f"{out_dir}/hourly", ["window_end_ms"])


def run_track_cleaner_job(spark: SparkSession, reports_path: str, out_dir: str) -> str:
    """Clean position reports and write:

    rejects/   reports dropped before the gate, with reason ('unfillable',
               'bad_draught', 'bad_time', 'bad_position'); versioned
    accepted/  accepted reports with filled fields (seq and fourteen fields); versioned
    tracks/    input=<id>/<committed attempt>/mmsi=<vessel>/: this input's
               lines per vessel as UTF-8 text with CRLF line ends, in seq
               order; the id is derived from the input, so a rerun on the same
               input finds it committed and appends nothing

    Returns the run id.
    """
    use_utc(spark)
    reports = select_reports(_read(spark, reports_path))
    # the same rows in any order give the same id, other rows another one
    content = F.sum(F.xxhash64(*reports.columns).cast("decimal(20,0)"))
    stats = reports.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1)), content).first()
    run_id = f"{stats[0]}-{stats[1]}-{stats[2]}-{int(stats[3] or 0) % 2**64:x}"
    filled = cleaning.fill_fields(reports).persist()
    unfillable = filled.filter(~F.col("kept")).select("seq", "mmsi", F.lit("unfillable").alias("reason"))
    checked = cleaning.report_rejects(filled.filter("kept").drop("kept"))
    write_version(unfillable.unionByName(checked), f"{out_dir}/rejects")
    accepted = tracks.clean_tracks(reports).persist()
    write_version(accepted, f"{out_dir}/accepted")
    write_track_files(accepted, f"{out_dir}/tracks", run_id)
    accepted.unpersist()
    filled.unpersist()
    return run_id


def write_track_files(accepted: DataFrame, folder: str, input_id: str) -> bool:
    """Per-vessel text files of export lines, in seq order, CRLF line ends.

    One task writes each vessel, as one file; its rows are sorted on disk, not
    in memory. Returns False when this input was already written.
    """
    lines = (tracks.export_lines(accepted)
             .repartition("mmsi").sortWithinPartitions("mmsi", "seq"))
    return commit_once(lines.select("mmsi", "line"), f"{folder}/input={input_id}", "text", ["mmsi"],
                       lineSep="\r\n", encoding="UTF-8")


def merge_latest_positions(spark: SparkSession, accepted: DataFrame, table_path: str) -> int:
    """Merge each vessel's newest accepted report into the positions table (larger seq wins)."""
    return upsert_latest(tracks.latest_positions(accepted), table_path, ["mmsi"], "seq")


def run_click_cap_job(spark: SparkSession, clicks_path: str, out_dir: str, cap: int = 100) -> None:
    """Write kept/ (clicks within the daily cap per user and ad), excess/ (the
    dropped clicks, the side output) and blacklist/, each a versioned table
    partitioned by day."""
    use_utc(spark)
    table = _read(spark, clicks_path)
    for name, df in (("kept", clicks.capped(table, cap)), ("excess", clicks.capped_excess(table, cap))):
        write_version(df.withColumn("day", utc_day("epoch_s")), f"{out_dir}/{name}", partition_by=["day"])
    write_version(clicks.blacklist(table, cap), f"{out_dir}/blacklist", partition_by=["day"])


def publish_lines_job(spark: SparkSession, lines_path: str, topic: str = "testTopic",
                      bootstrap_servers: str | None = None, fmt: str = "kafka", path: str | None = None) -> None:
    """Send every line, unchanged and keyless, to the topic (or to files for checks)."""
    publish(topic_records(_read(spark, lines_path).select("value"), topic), bootstrap_servers, fmt, path)
