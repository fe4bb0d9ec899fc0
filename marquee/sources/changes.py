"""Tables that only grow: a write appends its rows, and a read keeps the last one of each key.

A small write leaves all earlier files alone, so its cost doesn't depend on
the table. A write that was killed can be repeated: the same rows with the
same write order give the same table. Reads resolve keys in one shuffle;
:meth:`ChangeTable.compacted` writes the resolved rows to a new table once there
are many changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marquee.operators.latest import ORDER, keep_last
from marquee.schemas import TableSpec
from marquee.sources.keyed import ORDER_TYPE


class ChangeTable:
    """Rows of ``spec`` in a Parquet folder at ``path``, each with its write order."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.spec.schema.fields, StructField(ORDER, ORDER_TYPE, True)])

    def changes(self) -> DataFrame:
        """All rows as they were written."""
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def exists(self) -> bool:
        try:
            self.changes()
        except AnalysisException:
            return False
        return True

    def ensure(self) -> "ChangeTable":
        """Create the table, empty, when it does not exist yet."""
        if not self.exists():
            self.spark.createDataFrame([], self.stored_schema).write.mode("append").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """One row per key: the one with the highest write order."""
        return keep_last(self.changes(), self.spec.key).select(*self.spec.columns)

    def upsert(self, incoming: DataFrame, order: Column | None = None) -> list[int]:
        """Append rows that have a ``_write_order`` column, or take ``order`` for it.

        Rows of a key with a null are refused. Within a write they are laid out by
        key, which leaves as few files as their size allows. Returns no buckets:
        none is rewritten.
        """
        if order is not None:
            incoming = incoming.withColumn(ORDER, order)
        missing = F.lit(False)
        for name in self.spec.key:
            missing = missing | F.col(name).isNull()
        refused = F.raise_error(F.lit(f"null key in a write to {self.spec.name}")).cast(ORDER_TYPE)
        rows = incoming.select(*(F.col(f.name).cast(f.dataType) for f in self.spec.schema),
                               F.when(missing, refused).otherwise(F.col(ORDER).cast(ORDER_TYPE)).alias(ORDER))
        rows.repartition(*self.spec.key).sortWithinPartitions(*self.spec.key).write.mode("append").parquet(self.path)
        return []

    def without(self, unwanted: Column, path: str) -> "ChangeTable":
        """A new table at ``path`` with all changes but the unwanted, so that the rows they replaced count again.

        A compaction drops replaced rows, so only changes made since the last one can be taken back.
        """
        self.changes().where(~unwanted).write.parquet(path)
        return ChangeTable(self.spark, path, self.spec)

    def compacted(self, path: str) -> "ChangeTable":
        """A new table at ``path`` with one row per key; write to it from then on.

        Nothing may be written here meanwhile. This table's files stay as they are.
        """
        last = keep_last(self.changes(), self.spec.key)
        last.repartitionByRange(*self.spec.key).sortWithinPartitions(*self.spec.key).write.parquet(path)
        return ChangeTable(self.spark, path, self.spec)
