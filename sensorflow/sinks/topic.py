"""Publishing to a message topic.

Payload rows carry ``value`` (string) and optionally ``key``; the writer
uses Spark's Kafka data source, which needs the Kafka connector package on
the cluster's classpath.  Delivery is at least once: a micro-batch replayed
after a failure is published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_payload(df: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def publish(df: DataFrame, topic: str, bootstrap_servers: str, value_col: str = "value",
            key_col: str | None = None, options: dict[str, str] | None = None) -> None:
    """Publish a batch DataFrame's rows to ``topic``."""
    writer = topic_payload(df, value_col, key_col).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(df: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str,
                   value_col: str = "value", key_col: str | None = None):
    """Start a streaming publish to ``topic``; returns the query."""
    return (topic_payload(df, value_col, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
