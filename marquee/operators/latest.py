"""Last-write-wins resolution per primary key.

Every row that may replace another carries a write order: a struct of
(stage, t, name, part, pos) compared field by field. ``stage`` names where
the row came from (stored table, rating files, message log); the other fields
give its position there: (file, line_no) for files and (arrival, topic,
partition, offset) for messages. Exact copies share their order, so keeping
the highest order per key is idempotent and independent of how the input was
split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = "_write_order"

STAGE_STORED = 0
STAGE_FILES = 1
STAGE_MESSAGES = 2
# Results recomputed per micro-batch; ordered by the micro-batch id.
STAGE_BATCHES = 3


def write_order(stage: int, t: Column | None = None, name: Column | None = None,
                part: Column | None = None, pos: Column | None = None) -> Column:
    """A comparable write-order struct; absent parts compare as lowest."""
    return F.struct(
        F.lit(stage).alias("stage"),
        (t if t is not None else F.lit(0)).cast("bigint").alias("t"),
        (name if name is not None else F.lit("")).cast("string").alias("name"),
        (part if part is not None else F.lit(0)).cast("bigint").alias("part"),
        (pos if pos is not None else F.lit(0)).cast("bigint").alias("pos"),
    )


def stored_order() -> Column:
    return write_order(STAGE_STORED)


def line_order(file: str = "file", line_no: str = "line_no") -> Column:
    return write_order(STAGE_FILES, name=F.col(file), pos=F.col(line_no))


def message_order(arrival: str = "arrival", topic: str = "topic",
                  partition: str = "partition", offset: str = "offset") -> Column:
    return write_order(STAGE_MESSAGES, t=F.unix_micros(F.col(arrival)), name=F.col(topic),
                       part=F.col(partition), pos=F.col(offset))


def batch_order(batch_id: int) -> Column:
    """Write order of a result recomputed by micro-batch ``batch_id``."""
    return write_order(STAGE_BATCHES, t=F.lit(batch_id))


def keep_last(df: DataFrame, key: Sequence[str], order: str = ORDER,
              extra_partition: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the highest write order.

    ``row_number() == 1`` plans a WindowGroupLimit, which trims each input
    partition before the shuffle, so a key repeated many times (a hot user or
    a replayed file) costs one row per map task downstream.
    """
    window = Window.partitionBy(*extra_partition, *key).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1).drop("_rank"))
