"""Rating message logs as batch or streaming DataFrames, and message sinks.

A message log is either a Kafka topic set or a folder of Parquet files with
Kafka's columns (key, value, topic, partition, offset, timestamp). Both give
the same DataFrame, so every decoder and job runs unchanged on either. The
Kafka path needs the Spark Kafka connector on the classpath; it is not
exercised by this repository's tests, which use Parquet message folders.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import MESSAGES, TOPICS

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]


@dataclass(frozen=True)
class MessageSource:
    """Where rating messages come from.

    ``format`` is ``"parquet"`` (``path`` is a folder, optionally narrowed by
    ``glob``) or ``"kafka"`` (``options`` carry ``kafka.bootstrap.servers``).
    ``starting_offsets`` is ``"earliest"``, ``"latest"`` (Kafka only) or a
    mapping {topic: {partition: first offset}}. ``max_per_trigger`` limits a
    micro-batch: offsets for Kafka, files for a folder; ``max_bytes_per_trigger``
    limits a folder's micro-batch by size (whole files are kept together).
    """

    format: str = "parquet"
    path: str | None = None
    glob: str | None = None
    topics: Sequence[str] = TOPICS
    starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest"
    max_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def _position_filter(starting: Mapping[str, Mapping[int, int]]) -> Column:
    cond = F.lit(False)
    for topic, parts in starting.items():
        for part, first in parts.items():
            cond = cond | ((F.col("topic") == topic) & (F.col("partition") == int(part))
                           & (F.col("offset") >= int(first)))
    return cond


def _kafka(reader, source: MessageSource):
    reader = reader.format("kafka").options(**source.options).option("subscribe", ",".join(source.topics))
    starting = source.starting_offsets
    if not isinstance(starting, str):
        starting = json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in starting.items()})
    return reader.option("startingOffsets", starting)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                     "partition", "offset", "timestamp")


def _folder_rows(df: DataFrame, source: MessageSource) -> DataFrame:
    df = df.where(F.col("topic").isin(list(source.topics)))
    if isinstance(source.starting_offsets, str):
        if source.starting_offsets != "earliest":
            raise ValueError("a message folder can only be read from the earliest offset "
                             "or from explicit per-partition offsets")
    else:
        df = df.where(_position_filter(source.starting_offsets))
    return df.select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """All messages of the subscribed topics as a batch DataFrame."""
    if source.format == "kafka":
        return _kafka_columns(_kafka(spark.read, source).load())
    reader = spark.read.schema(MESSAGES)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return _folder_rows(reader.parquet(source.path), source)


def stream_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """The subscribed topics as a streaming DataFrame; several topics act as a union."""
    if source.format == "kafka":
        reader = _kafka(spark.readStream, source)
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_per_trigger)
        return _kafka_columns(reader.load())
    reader = spark.readStream.schema(MESSAGES)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    if source.max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", source.max_bytes_per_trigger)
    return _folder_rows(reader.parquet(source.path), source)


def table_source(data_dir: str, table: str = "rating_messages", **kwargs) -> MessageSource:
    """The message table ``<table>.parquet`` of a data folder, one file or a folder of files, as a message source."""
    # Written as a pattern, because a stream takes a plain path for a folder only.
    return MessageSource(format="parquet", path=f"{data_dir.rstrip('/')}/{table}.parque[t]", **kwargs)


def write_messages(messages: DataFrame, sink: str, path_or_options) -> None:
    """Write (key, value, topic) messages to Kafka or append them to a Parquet folder."""
    if sink == "kafka":
        messages.select("key", "value", "topic").write.format("kafka").options(**path_or_options).save()
    else:
        messages.write.mode("append").parquet(path_or_options)
