"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_folder

#: Bytes of texts or word lists that a task works on at once, but for longer single ones.
PART_BYTES = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared work folder and read back.

    This cuts the lineage, so later steps survive lost executors without
    repeating earlier ones, and several readers share one computation.
    """
    path = new_run_folder(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(df: DataFrame, schema: str, rows_of: Callable[[Iterable[dict]], Iterator[dict]]) -> DataFrame:
    """Run ``rows_of`` in every task: it takes an iterator of column dictionaries
    (one per Arrow batch, values as Python lists) and yields the same for the result."""
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        columns = ({name: batch.column(i) for i, name in enumerate(batch.schema.names)} for batch in batches)
        for out in rows_of(columns):
            arrays = [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type)
                      for f, x in zip(arrow, (out[f.name] for f in arrow))]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, fields)


def parts_of(column: pa.Array) -> Iterator[slice]:
    """Where to cut a column of texts or binary values, so that a part has few bytes.

    The words of a text take many times its memory, so a task never holds those of a whole batch.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist()
    return map(slice, [0, *cuts], [*cuts, len(column)])


def in_parts(batches: Iterable[dict], by: str = "text") -> Iterator[dict]:
    """Column dictionaries cut by :func:`parts_of` one of their columns."""
    for batch in batches:
        for part in parts_of(batch[by]):
            yield {name: column[part] for name, column in batch.items()}


def texts(column: pa.Array) -> list[str]:
    """Texts of an Arrow column, null as empty."""
    return [t or "" for t in column.to_pylist()]


class WordHashes(dict):
    """64-bit hashes of words, remembered per task and dropped when they grow too many."""

    LIMIT = 1_000_000

    def __missing__(self, word):
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def array(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def worker_memory(kind: type, *settings):
    """One memory of words per Python worker, kept from task to task until :func:`word_hashes` drops it."""
    return kind(*settings)


def word_hashes() -> WordHashes:
    """Hashes for one task, in the room of what earlier tasks left in this Python worker."""
    worker_memory.cache_clear()
    return WordHashes()


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalising steps of a public 64-bit mixing function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
