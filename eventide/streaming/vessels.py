"""The track cleaner on a live report stream.

Reports arrive in `seq` order, and nothing waits for later reports or is
dropped for lateness: order is by arrival, not by event time. Per vessel the
state is the gate's anchor (time and position) and the last non-missing
value of the five filled fields; it persists across micro-batches and
restarts through the checkpoint. A vessel's reports within one micro-batch
are processed in seq order by the same rules as the batch cleaner. Many vessels
share a state row and a call, as a call takes far longer than a few reports.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.geo import HAVERSINE_RADIUS_M
from eventide.operators.cleaning import KEEP_MARKER_FIELDS, MISSING_MARKERS, VOYAGE_FIELDS
from eventide.operators.gate import MAX_SPEED_M_S
from eventide.sinks.tables import upsert_latest, write_batch
from eventide.sources.vessel_reports import REPORT_FIELDS
from eventide.streaming.runner import start_each_batch
from eventide.streaming.shop import KEY_PARTS

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")

CLEAN_SCHEMA = "seq BIGINT, " + ", ".join(f"{f} STRING" for f in REPORT_FIELDS)
CHECKED_SCHEMA = CLEAN_SCHEMA + ", reason STRING"


def _number(text) -> float | None:
    if text is None or not isinstance(text, str) or not _NUMBER.fullmatch(text):
        return None
    return float(text)


def _time_ms(text) -> float | None:
    found = _TIME.fullmatch(text) if isinstance(text, str) else None
    if found is None:
        return None
    try:
        return datetime(*map(int, found.groups()), tzinfo=timezone.utc).timestamp() * 1000.0
    except ValueError:
        return None


def _present(text):
    if text is None or (isinstance(text, float) and math.isnan(text)) or text in MISSING_MARKERS:
        return None
    return text


def _haversine(lon1, lat1, lon2, lat2, radius):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2.0 * radius * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _clean_fn(max_speed: float, radius: float):
    limit_per_ms = max_speed / 1000.0

    def fn(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        vessels = json.loads(state.get[0]) if state.exists else {}
        rows = pd.concat(list(batches)).sort_values("seq", kind="stable")
        rows = rows.astype(object).where(rows.notna(), None)
        out = []
        for r in rows.to_dict("records"):
            vessel = vessels.setdefault(r["mmsi"], {"anchor": None, "last": {}})
            last = vessel["last"]
            t = _time_ms(r["updatetime"])
            lon, lat = _number(r["lon"]), _number(r["lat"])
            usable = (t is not None and lon is not None and lat is not None
                      and -180.0 <= lon <= 180.0 and -90.0 <= lat <= 90.0)
            anchors_now = usable and vessel["anchor"] is None
            if anchors_now:
                vessel["anchor"] = (t, lon, lat)
            given = _present(r["draught"])
            if given is not None:
                last["draught"] = given
            draught = last.get("draught")
            if draught is None:
                continue  # unfillable: remembers nothing
            filled = dict(r, draught=draught)
            for f in VOYAGE_FIELDS:
                value = _present(r[f])
                if value is not None:
                    last[f] = value
                elif f in last:
                    filled[f] = last[f]
                else:
                    filled[f] = r[f] if f in KEEP_MARKER_FIELDS else None
            reason = ("bad_draught" if _number(draught) is None else "bad_time" if t is None
                      else None if usable else "bad_position")
            if reason is not None:
                out.append(dict(filled, reason=reason))
            if anchors_now or reason is not None:
                continue
            a_t, a_lon, a_lat = vessel["anchor"]
            if _haversine(a_lon, a_lat, lon, lat, radius) <= limit_per_ms * (t - a_t):
                vessel["anchor"] = (t, lon, lat)
                out.append(dict(filled, reason=None))
        state.update((json.dumps(vessels),))
        if out:
            yield pd.DataFrame(out, columns=["seq", *REPORT_FIELDS, "reason"])

    return fn


def checked_track_stream(reports: DataFrame, max_speed_m_s: float = MAX_SPEED_M_S,
                         radius_m: float = HAVERSINE_RADIUS_M) -> DataFrame:
    """Both outputs of the cleaner on a report stream: seq, the fourteen filled fields, and reason.

    `reason` is null for accepted reports and says why the others cannot be
    checked ('bad_draught', 'bad_time', 'bad_position'). Reports without a
    draught to fill and those that only fail the speed gate give no row.
    """
    rows = reports.select("seq", *REPORT_FIELDS).filter(F.col("mmsi").isNotNull())
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("mmsi"), F.lit(KEY_PARTS)).cast("int"))
    return dealt.groupBy("part").applyInPandasWithState(
        _clean_fn(max_speed_m_s, radius_m), CHECKED_SCHEMA, "vessels STRING", "append", GroupStateTimeout.NoTimeout)


def clean_track_stream(reports: DataFrame, max_speed_m_s: float = MAX_SPEED_M_S,
                       radius_m: float = HAVERSINE_RADIUS_M) -> DataFrame:
    """Accepted, filled reports of a report stream (seq and the fourteen fields)."""
    return checked_track_stream(reports, max_speed_m_s, radius_m).filter(F.col("reason").isNull()).drop("reason")


def _clean_sinks(path: str, files_path: str | None, positions_path: str | None, rejects_path: str | None):
    """foreachBatch: accepted rows per batch, per-vessel CRLF text files, latest positions, rejects."""
    from eventide.operators.tracks import export_lines, latest_positions

    write_rows = write_batch(path)
    write_rejects = write_batch(rejects_path) if rejects_path else None
    write_files = write_batch(files_path, "text", ["mmsi"], lineSep="\r\n") if files_path else None

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = batch.persist()
        if write_rejects is not None:
            write_rejects(checked.filter(F.col("reason").isNotNull()).select("seq", "mmsi", "reason"), batch_id)
        batch = checked.filter(F.col("reason").isNull()).drop("reason")
        write_rows(batch, batch_id)
        if write_files is not None:
            lines = export_lines(batch).repartitionByRange("mmsi", "seq").sortWithinPartitions("mmsi", "seq")
            write_files(lines.select("mmsi", "line"), batch_id)
        if positions_path is not None:
            upsert_latest(latest_positions(batch), positions_path, ["mmsi"], "seq")
        checked.unpersist()

    return run


def start_clean_tracks(reports: DataFrame, path: str, checkpoint: str, files_path: str | None = None,
                       positions_path: str | None = None, rejects_path: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Run the streaming cleaner; accepted rows go to path, optionally per-vessel
    text files under files_path, a latest-position table at positions_path, and
    reports that cannot be checked, with the reason, under rejects_path."""
    return start_each_batch(checked_track_stream(reports), _clean_sinks(path, files_path, positions_path, rejects_path),
                            checkpoint, trigger)
