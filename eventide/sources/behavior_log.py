"""Typed behaviour events from raw comma-separated log lines.

A line is `user_id,item_id,category_id,behavior,epoch_s`, no header and no
quoting. Lines are split on commas with `split` rather than read with the CSV
reader, because extra trailing fields are allowed and must not mark a line
corrupt. Every numeric field must be a plain decimal integer (an optional
sign, then digits: no spaces, byte-order mark or carriage return) that fits
its type, and the time must lie in [1000000000, 4102444800) seconds, which
rejects millisecond times and zeros. Invalid lines are set aside with the
first failing reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from eventide.functions.eventtime import event_ts
from eventide.functions.parsing import strict_int, strict_long

# The five positional fields of a behaviour line.
BEHAVIOR_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("epoch_s", LongType()),
])

# Accepted event times: 2001-09-09 01:46:40 UTC up to 2100-01-01 UTC, exclusive.
MIN_EPOCH_S = 1_000_000_000
MAX_EPOCH_S = 4_102_444_800

_PARSERS = {LongType(): strict_long, IntegerType(): strict_int}


def _parsed_fields(value: Column, schema: StructType) -> list[Column]:
    parts = F.split(value, ",", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        parse = _PARSERS.get(field.dataType)
        cols.append((parse(raw) if parse else raw).alias(field.name))
    return cols


def with_parse_result(lines: DataFrame, value_col: str = "value",
                      schema: StructType = BEHAVIOR_SCHEMA,
                      time_field: str = "epoch_s") -> DataFrame:
    """Add the parsed fields and a `reason` column (null for valid lines).

    Reasons, first failing one wins: 'too_few_fields', 'bad_number',
    'time_out_of_range'.
    """
    value = F.col(value_col)
    n_fields = F.size(F.split(value, ",", -1))
    fields = _parsed_fields(value, schema)
    numeric = [f.name for f in schema.fields if f.dataType in _PARSERS]
    df = lines.select("*", *fields)
    bad_number = F.lit(False)
    for name in numeric:
        bad_number = bad_number | F.col(name).isNull()
    t = F.col(time_field)
    reason = (F.when(n_fields < len(schema.fields), F.lit("too_few_fields"))
              .when(bad_number, F.lit("bad_number"))
              .when((t < MIN_EPOCH_S) | (t >= MAX_EPOCH_S), F.lit("time_out_of_range")))
    return df.withColumn("reason", reason)


def parse_behavior_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid lines as typed events plus `ts`, other input columns kept in front.

    Output: <input columns but value>, user_id, item_id, category_id,
    behavior, epoch_s, ts.
    """
    keep = [c for c in lines.columns if c != value_col]
    parsed = with_parse_result(lines, value_col)
    return (parsed.filter(F.col("reason").isNull())
            .select(*keep, *BEHAVIOR_SCHEMA.fieldNames(), event_ts("epoch_s").alias("ts")))


def behavior_line_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Invalid lines, unchanged, with the first failing `reason`."""
    parsed = with_parse_result(lines, value_col)
    return (parsed.filter(F.col("reason").isNotNull())
            .select(*lines.columns, "reason"))


def split_behavior_lines(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(events, rejects) from one parse, for jobs that keep both."""
    return parse_behavior_lines(lines, value_col), behavior_line_rejects(lines, value_col)
