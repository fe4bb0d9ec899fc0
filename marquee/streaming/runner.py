"""Starting, running and stopping streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.session import working_partitions

log = logging.getLogger(__name__)

# Production cadence of the ingest jobs: one micro-batch per second.
EVERY_SECOND: Mapping[str, object] = {"processingTime": "1 second"}
# Process what is available now, in as many micro-batches as the source
# limits allow, then stop: used to replay a log to completion.
AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def default_state_partitions(spark) -> int:
    """State partitions for a new stateful query: the session's shuffle partitions.
    A query keeps them for the life of its checkpoint."""
    return working_partitions(spark)


@contextmanager
def state_partitions(spark, n: int | None) -> Iterator[None]:
    """Start queries inside this block with ``n`` shuffle (and state) partitions.

    The number is fixed in a query's checkpoint when it first starts; a
    restarted query keeps its recorded number whatever the session says.
    """
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n or default_state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: Mapping[str, object] = EVERY_SECOND, output_mode: str = "update",
                  name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` feeding each micro-batch to ``process(batch, batch_id)``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def start_files(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                trigger: Mapping[str, object] = EVERY_SECOND, fmt: str = "parquet",
                partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` appending to a file sink (exactly once through its commit log)."""
    writer = (stream.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise failures."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def drain(*queries: StreamingQuery) -> None:
    """Let running queries (any trigger) process everything available, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it has finished a micro-batch, whatever is left to read."""
    try:
        while query.isActive and query.lastProgress is None:
            time.sleep(0.05)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def skip_empty(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so that empty micro-batches write nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            log.debug("micro-batch %s is empty; skipped", batch_id)
            return
        process(batch, batch_id)
    return run
