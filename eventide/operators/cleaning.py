"""Filling a vessel's missing voyage fields from its earlier reports.

Five fields use a missing-value marker: null, '' or '0' (tested on the
text, so '0.0' and ' 0' are values). A missing draught takes the vessel's
last known draught; a report whose draught stays missing is dropped and
remembers nothing. Dropped reports can only precede the vessel's first
draught, so the other four fields are filled over kept reports alone. With
no history, `eta` keeps its original marker while the other three become
null. Fills are chunked scans over (vessel, seq range), never one task per
vessel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import is_number, report_time, strict_double
from eventide.operators.scans import DEFAULT_CHUNK, last_non_null
from eventide.sources.vessel_reports import REPORT_FIELDS

MISSING_MARKERS = ("", "0")
FILLED_FIELDS = ["static_info_updatetime", "eta", "dest", "destination_tidied", "draught"]
VOYAGE_FIELDS = ["static_info_updatetime", "eta", "dest", "destination_tidied"]
# Fields that keep their original marker when there is nothing to fill from.
KEEP_MARKER_FIELDS = ("eta",)


def present(c: str | Column) -> Column:
    """The value, or null when it is a missing-value marker."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*MISSING_MARKERS), col)


def normalize_missing(reports: DataFrame, fields: list[str] = FILLED_FIELDS) -> DataFrame:
    """Markers of the filled fields become nulls; everything else unchanged."""
    return reports.withColumns({f: present(f) for f in fields})


def fill_fields(reports: DataFrame, keep_marker: tuple[str, ...] = KEEP_MARKER_FIELDS,
                chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Filled reports of known vessels; also keeps `kept` for rows the fill drops.

    A report is kept from the vessel's first report with a draught on, which
    a per-vessel minimum finds without ordering anything; all five fields are
    then filled in one chunked scan. Output: seq, the fourteen fields (five
    filled), kept BOOLEAN.
    """
    known = reports.filter(F.col("mmsi").isNotNull())
    first = (known.filter(present("draught").isNotNull())
             .groupBy("mmsi").agg(F.min("seq").alias("_first_draught")))
    marked = (known.join(first, "mmsi", "left")
              .withColumn("kept", F.coalesce(F.col("seq") >= F.col("_first_draught"), F.lit(False))))
    # Values of dropped rows are hidden from the fill, so they are never remembered.
    hidden = marked.withColumns({f"_k_{f}": F.when(F.col("kept"), present(f)) for f in FILLED_FIELDS})
    filled = last_non_null(hidden, ["mmsi"], "seq", [f"_k_{f}" for f in FILLED_FIELDS], suffix="_fill",
                           chunk_size=chunk_size)
    out = {}
    for f in FILLED_FIELDS:
        value = F.col(f"_k_{f}_fill")
        out[f] = F.coalesce(value, F.col(f)) if f in keep_marker else value
    return filled.withColumns(out).select("seq", *REPORT_FIELDS, "kept")


def kept_reports(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reports that survive the fill, with filled values (seq and fourteen fields)."""
    return fill_fields(reports, chunk_size=chunk_size).filter("kept").drop("kept")


def unfillable(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reports of known vessels whose draught cannot be filled: seq, mmsi."""
    return fill_fields(reports, chunk_size=chunk_size).filter(~F.col("kept")).select("seq", "mmsi")


def usable_time(c: str = "updatetime") -> Column:
    return report_time(c)


def valid_lon(c: str = "lon") -> Column:
    v = strict_double(c)
    return F.when(v.between(-180.0, 180.0), v)


def valid_lat(c: str = "lat") -> Column:
    v = strict_double(c)
    return F.when(v.between(-90.0, 90.0), v)


def reject_reason() -> Column:
    """First failing check of a filled report, or null when it can be checked."""
    return (F.when(~is_number("draught"), F.lit("bad_draught"))
            .when(usable_time().isNull(), F.lit("bad_time"))
            .when(valid_lon().isNull() | valid_lat().isNull(), F.lit("bad_position")))


def report_rejects(filled: DataFrame) -> DataFrame:
    """Filled reports that cannot be checked: seq, mmsi, reason."""
    return (filled.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
            .select("seq", "mmsi", "reason"))
