"""Message-topic source: a stream of records in the message-source schema
(``key, value, topic, partition, offset, timestamp, timestampType``).

On a cluster this is Spark's Kafka source (the connector package must be on
the classpath).  Every record job also accepts a file stream or table with
the same schema, which is how archived topics are replayed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def subscribe(spark: SparkSession, topic: str, bootstrap_servers: str, group_id: str | None = None,
              starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked in the query checkpoint,
    so a restarted query resumes from its last committed offsets."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def subscribe_partitions(spark: SparkSession, topic: str, bootstrap_servers: str, partitions: Sequence[int],
                         starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> list[DataFrame]:
    """One stream per partition of ``topic``, for ``in_arrival_order``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return [reader.option("assign", json.dumps({topic: [p]})).load() for p in partitions]


def in_arrival_order(partitions: Sequence[DataFrame], disorder: str = "1 millisecond") -> DataFrame:
    """All partitions in one stream whose watermark follows the one farthest behind.

    Each partition has a watermark of its own, and Spark goes by the lowest: what it
    has passed has arrived from every partition.  Jobs that fold records in arrival
    order wait for it.  Record times may fall back by less than ``disorder`` within a
    partition.  A partition without traffic holds the others back, so producers should
    send it an empty record now and then; those count here and are dropped later.
    """
    return reduce(DataFrame.unionByName, [p.withWatermark("timestamp", disorder) for p in partitions])
