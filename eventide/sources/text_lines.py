"""Raw text lines, one row per line, as a file or a topic delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """One `value STRING` row per line of the text files under path."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      line_sep: str | None = None) -> DataFrame:
    """Streaming `value STRING` rows of new text files as they land in folder."""
    reader = spark.readStream.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
