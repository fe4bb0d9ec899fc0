"""Tables that are replaced together: readers see a set only once all of it is written."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import batch_order
from marquee.schemas import PUBLISHED_SETS
from marquee.sources.changes import ChangeTable


class TableSet:
    """The tables under ``root``, of which the last complete set counts.

    Each set has a folder of its own. Its name is recorded when all its tables
    are written, so a failure halfway leaves the set before it current. Folders of
    earlier sets stay until they are removed by hand.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._published = ChangeTable(spark, f"{root}/published", PUBLISHED_SETS)

    def publish(self, tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> None:
        """Write tables, given by name with the columns of their key, in the order of their keys, as the new current set."""
        name = uuid.uuid4().hex
        for table, (rows, key) in tables.items():
            rows.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(f"{self.root}/{name}/{table}")
        record = self.spark.createDataFrame([("current", name)], PUBLISHED_SETS.schema)
        self._published.upsert(record, order=batch_order(time.time_ns()))

    def read(self, table: str) -> DataFrame:
        """A table of the current set."""
        current = self._published.read().first() if self._published.exists() else None
        if current is None:
            raise ValueError(f"{self.root} has no complete set")
        return self.spark.read.parquet(f"{self.root}/{current['folder']}/{table}")
