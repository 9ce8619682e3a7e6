"""Ship position reports: fourteen raw text fields plus an arrival order.

Fields are read by name; any other columns in the input are ignored. `seq`
is the arrival order, which the cleaner follows instead of report time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.sources.tables import read_table

REPORT_FIELDS = ["mmsi", "updatetime", "lon", "lat", "course", "speed", "heading", "rot", "status",
                 "static_info_updatetime", "eta", "dest", "destination_tidied", "draught"]

REPORT_SCHEMA = StructType([StructField("seq", LongType())]
                           + [StructField(f, StringType()) for f in REPORT_FIELDS])


def select_reports(df: DataFrame) -> DataFrame:
    """seq and the fourteen fields, by name."""
    return df.select("seq", *REPORT_FIELDS)


def read_reports(spark: SparkSession, tables_dir: str, name: str = "vessel_reports") -> DataFrame:
    return select_reports(read_table(spark, tables_dir, name))
