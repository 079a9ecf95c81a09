"""Kafka topics as sources.

These readers need the ``spark-sql-kafka`` package on the classpath. The rest of
riverbed takes the DataFrames they return (the envelope columns ``key, value,
topic, partition, offset, timestamp``) and never depends on Kafka itself, so the
same operators run on envelope tables and file streams.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


# Kafka's number for the earliest offset of a partition.
EARLIEST = -2


def starting_offsets(topic: str, start, partitions: int | None = None) -> str:
    """Kafka's ``startingOffsets`` value for ``'earliest'``, ``'latest'`` or a
    ``{partition: offset}`` map.

    The source wants every partition named, so with a map that leaves some out,
    ``partitions`` says how many the topic has; those start earliest."""
    if start in ("earliest", "latest"):
        return start
    offsets = dict.fromkeys(range(partitions or 0), EARLIEST) | {int(p): int(o) for p, o in start.items()}
    return json.dumps({topic: {str(p): offsets[p] for p in sorted(offsets)}})


def kafka_options(servers: str, topics: list[str] | str, start="earliest",
                  group_prefix: str | None = None, bounded: bool = False,
                  partitions: int | None = None, fail_on_data_loss: bool = True) -> dict:
    """Options of a Kafka read subscribing to one or more topics.

    Records that expired before they were read fail the query, unless
    ``fail_on_data_loss`` is off."""
    if isinstance(topics, str):
        topics = [topics]
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if isinstance(start, dict):
        if len(topics) != 1:
            raise ValueError("an offset map applies to a single topic")
        opts["startingOffsets"] = starting_offsets(topics[0], start, partitions)
    else:
        opts["startingOffsets"] = start
    if bounded:
        opts["endingOffsets"] = "latest"
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    return opts


def topic_stream(spark: SparkSession, servers: str, topic: str, start="earliest") -> DataFrame:
    """Unbounded read of a topic as envelopes."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, start)).load()


def multi_topic_stream(spark: SparkSession, servers: str, topics: list[str],
                       start="earliest") -> DataFrame:
    """One read over several topics; rows are told apart by their ``topic``."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topics, start)).load()


def topic_snapshot(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Bounded read of everything currently in a topic, as a static table."""
    return spark.read.format("kafka").options(
        **kafka_options(servers, topic, "earliest", bounded=True)).load()


def offset_replay(spark: SparkSession, servers: str, topic: str, start,
                  group_prefix: str | None = None, partitions: int | None = None) -> DataFrame:
    """A stream of ``topic`` from a chosen position, with its own consumer group
    prefix so that readers do not share positions. The position survives a
    restart through the query's checkpoint."""
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, start, group_prefix=group_prefix, partitions=partitions)).load()
