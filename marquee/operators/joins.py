"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its rows written as JSON, that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim`` marked for broadcast when its rows take at most ``max_bytes``.

    The size is summed up where the rows are; beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join instead.
    """
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(dim) if size <= max_bytes else dim
