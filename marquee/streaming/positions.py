"""Which positions of a message log were processed, kept as merged intervals.

Offsets of a topic's partition mostly follow each other, so what was seen is a
few intervals and the state grows with the gaps, not with the messages. Each
micro-batch reads the intervals as they were after the batch before it and
writes its own, so a batch that is repeated finds what it found the first time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Offsets that one task looks at together; intervals end where such a span does.
SPAN = 1 << 18
INTERVALS = "topic string, partition int, first long, last long"


class SeenPositions:
    """The processed positions of one streaming query, in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: int | None = None

    def before(self, batch_id: int) -> DataFrame:
        """The intervals known before a batch: topic, partition, first, last."""
        if self._written is None or self._written >= batch_id:  # a restart, or a batch that is repeated
            try:
                known = self.spark.read.schema(f"{INTERVALS}, batch_id long").parquet(self.path)
            except AnalysisException:
                return self.spark.createDataFrame([], INTERVALS)
            self._written = known.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            if self._written is None:
                return self.spark.createDataFrame([], INTERVALS)
        # A killed attempt may have left a part of the same intervals.
        return self.spark.read.schema(INTERVALS).parquet(f"{self.path}/batch_id={self._written}").distinct()

    @contextmanager
    def unseen(self, messages: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The messages whose position no earlier batch held, each position once.

        On leaving, their positions count as seen by later batches.
        """
        span = F.floor(F.col("first") / SPAN).alias("span")
        new = messages.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"),
                              F.struct("*").alias("message"))
        old = self.before(batch_id).withColumn("message", F.lit(None).cast(new.schema["message"].dataType))
        own = Window.partitionBy("topic", "partition", "span").orderBy("first", F.col("message").isNotNull())
        reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
        rows = new.unionByName(old).select("*", span).withColumn("reached", F.coalesce(reached, F.col("first") - 2)).persist()
        try:
            yield rows.where(F.col("message").isNotNull() & (F.col("reached") < F.col("first"))).select("message.*")
            gap = F.sum((F.col("first") > F.col("reached") + 1).cast("int")).over(own.rowsBetween(Window.unboundedPreceding, 0))
            merged = rows.withColumn("gap", gap).groupBy("topic", "partition", "span", "gap").agg(
                F.min("first").alias("first"), F.max("last").alias("last"))
            merged.select("topic", "partition", "first", "last", F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
                "append").partitionBy("batch_id").parquet(self.path)
            self._written = batch_id
        finally:
            rows.unpersist()
