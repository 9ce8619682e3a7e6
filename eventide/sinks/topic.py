"""Message-topic records and their delivery.

A record is (topic, key, value) with a null key and the line text as value.
Delivery goes through Spark's Kafka sink, which fails the job when a record
cannot be delivered. Where that connector is not on the classpath, records
can be written to any other sink format (for instance JSON files) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_records(lines: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """One keyless record per row: topic STRING, key STRING (null), value STRING."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                        F.col(value_col).alias("value"))


def publish(records: DataFrame, bootstrap_servers: str | None = None, fmt: str = "kafka",
            path: str | None = None) -> None:
    """Write records to a topic (fmt='kafka') or, for checks, to files under path."""
    if fmt == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka format")
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .save())
        return
    if path is None:
        raise ValueError("path is required for file formats")
    records.write.mode("append").format(fmt).save(path)


def publish_stream(records: DataFrame, checkpoint: str, bootstrap_servers: str | None = None,
                   fmt: str = "kafka", path: str | None = None, trigger: dict | None = None):
    """Start a streaming delivery of records; progress is kept in checkpoint."""
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka format")
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    else:
        if path is None:
            raise ValueError("path is required for file formats")
        writer = writer.format(fmt).option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
