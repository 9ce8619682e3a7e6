"""Typed events from one feed of several comma-separated logs.

Each line says which log it belongs to, and each log has its own fields. All
lines are parsed in one pass: a column takes its value from the position that the
line's log has for it. Numbers must be plain decimal integers and times lie in
the range of `sources.behavior_log`; invalid lines are set aside with the first
failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from eventide.functions.parsing import strict_long
from eventide.sources.behavior_log import MAX_EPOCH_S, MIN_EPOCH_S

LONG, TEXT = LongType(), StringType()


def _layout(**fields: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


#: The fields of each log, in the order of its lines.
LAYOUTS = {
    "ad_click": _layout(user_id=LONG, ad_id=LONG, province=TEXT, city=TEXT, epoch_s=LONG),
    "login": _layout(user_id=LONG, ip=TEXT, outcome=TEXT, epoch_s=LONG),
    "order": _layout(order_id=LONG, action=TEXT, tx_id=TEXT, epoch_s=LONG),
    "receipt": _layout(tx_id=TEXT, channel=TEXT, epoch_s=LONG),
}


def _first_true(cases: list[tuple[Column, Column]]) -> Column:
    out = F
    for condition, value in cases:
        out = out.when(condition, value)
    return out


def with_fields(lines: DataFrame, layouts: dict[str, StructType] = LAYOUTS) -> DataFrame:
    """Lines (entry_no, log, value) with the fields of all logs and `reason`, null for valid lines.

    Fields that a line's log does not have are null. Reasons: 'unknown_log',
    'too_few_fields', 'bad_number', 'time_out_of_range'. Extra fields are ignored.
    """
    parts, log = F.split("value", ",", -1), F.col("log")
    holders: dict[str, list[str]] = {}
    for name, layout in layouts.items():
        for field in layout.fieldNames():
            holders.setdefault(field, []).append(name)
    numeric = {f.name for layout in layouts.values() for f in layout.fields if f.dataType == LONG}
    columns = []
    for field, logs in holders.items():
        raw = _first_true([(log == name, F.get(parts, F.lit(layouts[name].fieldNames().index(field)))) for name in logs])
        columns.append((strict_long(raw) if field in numeric else raw).alias(field))
    wanted = _first_true([(log == name, F.lit(len(layout.fields))) for name, layout in layouts.items()])
    bad = F.lit(False)
    for field in sorted(numeric):
        bad = bad | (log.isin(holders[field]) & F.col(field).isNull())
    t = F.col("epoch_s")
    reason = (F.when(~F.coalesce(log.isin(list(layouts)), F.lit(False)), "unknown_log").when(F.size(parts) < wanted, "too_few_fields")
              .when(bad, "bad_number").when((t < MIN_EPOCH_S) | (t >= MAX_EPOCH_S), "time_out_of_range"))
    return lines.select("entry_no", "log", "value", *columns).withColumn("reason", reason)


def events_of(parsed: DataFrame, log: str) -> DataFrame:
    """The valid lines of one log: entry_no and the log's own fields."""
    return parsed.filter((F.col("log") == log) & F.col("reason").isNull()).select("entry_no", *LAYOUTS[log].fieldNames())


def all_events(parsed: DataFrame) -> DataFrame:
    """The valid lines of all logs in one table."""
    return parsed.filter(F.col("reason").isNull()).drop("value", "reason")


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Invalid lines: entry_no, log, value, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("entry_no", "log", "value", "reason")
