"""Keyed tables on Parquet: one row per primary key, later writes win.

Layout: Hive-style folders ``_bucket=<b>`` where ``b = pmod(xxhash64(key), B)``
over the whole primary key, so that no single hot movie or user makes one
bucket much larger than the rest. Inside a bucket, files are sorted by the key,
so a filter on the first key column skips row groups by their statistics and a
filter on the full key also prunes to a single bucket folder.

A table whose key holds a time (the window tables) can add a period level
above the buckets, ``_period=<time // period_ms>/_bucket=<b>``: windows only
change until the watermark passes them, so an upsert then touches the latest
periods only and its cost does not grow with the table's history.

An upsert reads only the partitions its rows touch, resolves each key by write
order (see ``marquee.operators.latest``), and rewrites exactly those partitions
with dynamic partition overwrite. New files are staged until all are written,
so a job that fails before then leaves the previous ones in place; one killed
while the finished folders replace the old ones can lose a partition, which
must then be loaded again. A replayed upsert of the same rows leaves the table
unchanged. There must be a
single writer per table at a time. For frequent small writes take a
``ChangeTable`` (``marquee.sources.changes``). The bucket count ``B`` should follow the rows (per
period), which :func:`bucket_count` works out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marquee.operators.latest import ORDER, stored_order, write_order
from marquee.schemas import TableSpec

BUCKET = "_bucket"
PERIOD = "_period"
_SRC = "_src"

ORDER_TYPE = StructType([
    StructField("stage", IntegerType(), False), StructField("t", LongType(), True),
    StructField("name", StringType(), True), StructField("part", LongType(), True),
    StructField("pos", LongType(), True),
])


#: Rows that a bucket should hold, as a task that rewrites one sorts all of it.
BUCKET_ROWS = 1_000_000


def bucket_count(rows: int, least: int = 16) -> int:
    """Buckets for a table that will hold up to ``rows`` rows."""
    return max(least, -(-rows // BUCKET_ROWS))


class KeyedTable:
    """A Parquet table at ``path`` with schema and key from ``spec``.

    ``period_column`` (a key column holding epoch milliseconds) adds a time
    partition level of ``period_ms`` per folder.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, buckets: int = 16,
                 period_column: str | None = None, period_ms: int = 3_600_000):
        if buckets < 1:
            raise ValueError("buckets must be positive")
        if period_column is not None and period_column not in spec.key:
            raise ValueError("the period column must be part of the key")
        self.spark = spark
        self.path = path
        self.spec = spec
        self.buckets = buckets
        self.period_column = period_column
        self.period_ms = period_ms
        self._exists = False
        self._layout_checked = False

    # -- layout -------------------------------------------------------------
    @property
    def key(self) -> tuple[str, ...]:
        return self.spec.key

    @property
    def partition_columns(self) -> list[str]:
        return [PERIOD, BUCKET] if self.period_column else [BUCKET]

    @property
    def stored_schema(self) -> StructType:
        extra = [StructField(ORDER, ORDER_TYPE, True)]
        if self.period_column:
            extra.append(StructField(PERIOD, LongType(), True))
        extra.append(StructField(BUCKET, IntegerType(), True))
        return StructType(list(self.spec.schema.fields) + extra)

    def bucket_of(self, *key_cols: Column) -> Column:
        cols = key_cols or tuple(F.col(k) for k in self.key)
        typed = [c.cast(self.spec.schema[k].dataType) for c, k in zip(cols, self.key)]
        return F.pmod(F.xxhash64(*typed), F.lit(self.buckets)).cast("int")

    def period_of(self, col: Column | None = None) -> Column:
        col = col if col is not None else F.col(self.period_column)
        return F.floor(col / F.lit(self.period_ms)).cast("bigint")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with each folder's in one task; without periods, a task never gets two buckets."""
        if self.period_column:
            return rows.repartition(*self.partition_columns)
        return rows.repartitionById(self.buckets, F.col(BUCKET))

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        if self.period_column:
            df = df.withColumn(PERIOD, self.period_of())
        return df.withColumn(BUCKET, self.bucket_of())

    # -- layout record --------------------------------------------------------
    # The bucket count and period size decide where a key lives, so they are
    # recorded next to the data (``_layout``, hidden from Parquet readers) and
    # checked before any later write: a table opened with another layout
    # would otherwise receive a second copy of its keys.
    @property
    def _layout_path(self) -> str:
        return f"{self.path}/_layout"

    def _layout_row(self) -> tuple:
        return (self.buckets, self.period_column or "", self.period_ms if self.period_column else 0)

    def _record_layout(self) -> None:
        (self.spark.createDataFrame([self._layout_row()], "buckets int, period_column string, period_ms bigint")
         .coalesce(1).write.mode("errorifexists").json(self._layout_path))
        self._layout_checked = True

    def _check_layout(self) -> None:
        if self._layout_checked:
            return
        try:
            rows = self.spark.read.schema("buckets int, period_column string, period_ms bigint") \
                .json(self._layout_path).collect()
        except AnalysisException:
            rows = []
        if rows and tuple(rows[0]) != self._layout_row():
            raise ValueError(f"{self.path} was written with layout {tuple(rows[0])}, "
                             f"not {self._layout_row()} (buckets, period column, period ms)")
        self._layout_checked = True

    # -- reading ------------------------------------------------------------
    def exists(self) -> bool:
        if self._exists:
            return True
        try:
            self.spark.read.schema(self.stored_schema).parquet(self.path)
        except AnalysisException:
            return False
        self._exists = True
        return True

    def ensure(self) -> "KeyedTable":
        """Create the table, empty, when it does not exist yet."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.stored_schema)
            empty.write.mode("append").partitionBy(*self.partition_columns).parquet(self.path)
            self._record_layout()
            self._exists = True
        else:
            self._check_layout()
        return self

    def _read_stored(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The rows of the table with its declared columns."""
        return self._read_stored().select(*self.spec.columns)

    def read_buckets(self, buckets: list[int] | None) -> DataFrame:
        """Rows of the given buckets (all when None) with their ``_bucket`` column."""
        df = self._read_stored()
        if buckets is not None:
            df = df.where(F.col(BUCKET).isin(list(buckets)))
        return df.select(*self.spec.columns, BUCKET)

    def lookup(self, **key_values) -> DataFrame:
        """Rows matching a key prefix; a full key also prunes to one bucket."""
        unknown = set(key_values) - set(self.key)
        if unknown:
            raise ValueError(f"not key columns: {sorted(unknown)}")
        df = self._read_stored()
        for name, value in key_values.items():
            df = df.where(F.col(name) == F.lit(value).cast(self.spec.schema[name].dataType))
        if self.period_column in key_values:
            df = df.where(F.col(PERIOD) == self.period_of(F.lit(key_values[self.period_column])))
        if set(key_values) == set(self.key):
            df = df.where(F.col(BUCKET) == self.bucket_of(*[F.lit(key_values[k]) for k in self.key]))
        return df.select(*self.spec.columns)

    # -- writing ------------------------------------------------------------
    def _write(self, df: DataFrame, new_table: bool = False) -> None:
        """Write partition folders: a new table must not exist yet; otherwise only
        the partitions present in ``df`` are replaced (dynamic partition overwrite)."""
        writer = (df.sortWithinPartitions(*self.partition_columns, *self.key).write
                  .partitionBy(*self.partition_columns))
        if new_table:
            writer.mode("errorifexists").parquet(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def create(self, df: DataFrame) -> "KeyedTable":
        """Create the table from ``df``, whose keys must already be unique.

        Fails if the table already exists; use ``upsert`` to change a table.
        """
        rows = self._with_partitions(df.select(*self.spec.columns, stored_order().alias(ORDER)))
        self._write(self._dealt(rows), new_table=True)
        self._record_layout()
        self._exists = True
        return self

    def upsert(self, incoming: DataFrame, order: Column | None = None) -> list[int]:
        """Merge ``incoming`` rows into the table by key; later writes win.

        ``incoming`` holds the declared columns and either a ``_write_order``
        column or an ``order`` expression. A column outside the key that it
        lacks keeps its stored value, and is null for new keys. Among incoming rows of one key the
        highest order wins. Against a stored row, an incoming row wins unless
        both come from the same stage and the stored one is later, which
        makes replays and any split of an ordered input into batches give the
        same table. Returns the buckets rewritten.
        """
        fresh = not self.exists()
        if not fresh:
            self._check_layout()
        if order is not None:
            incoming = incoming.withColumn(ORDER, order)
        null_keys = F.lit(False)
        for k in self.key:
            null_keys = null_keys | F.col(k).isNull()
        kept = [c for c in self.spec.columns if c not in incoming.columns and c not in self.key]
        rows = incoming.select(*[(F.lit(None) if c in kept else F.col(c)).cast(self.spec.schema[c].dataType).alias(c)
                                 for c in self.spec.columns],
                               F.col(ORDER).cast(ORDER_TYPE).alias(ORDER))
        rows = self._with_partitions(rows).withColumn(BUCKET, F.when(null_keys, F.raise_error(
            F.lit(f"null key in upsert into {self.spec.name}"))).otherwise(F.col(BUCKET)))
        if fresh:
            both = self._dealt(rows.withColumn(_SRC, F.lit(1)))
            touched = list(range(self.buckets))
        else:
            # computed twice (touched partitions, then the merge), so kept once
            rows = rows.persist()
            seen = rows.select(*self.partition_columns).distinct().collect()
            if not seen:
                rows.unpersist()
                return []
            touched = sorted({r[BUCKET] for r in seen})
            stored = self._read_stored().where(F.col(BUCKET).isin(touched))
            if self.period_column:
                stored = stored.where(F.col(PERIOD).isin(sorted({r[PERIOD] for r in seen})))
            both = self._dealt(stored.withColumn(_SRC, F.lit(0)).unionByName(rows.withColumn(_SRC, F.lit(1))))
        per_key = Window.partitionBy(*self.partition_columns, *self.key)
        best_in = F.max(F.when(F.col(_SRC) == 1, F.col(ORDER))).over(per_key)
        both = both.withColumn("_best_in", best_in)
        for c in kept:
            both = both.withColumn(c, F.first(F.when(F.col(_SRC) == 0, F.col(c)), ignorenulls=True).over(per_key))
        contends = (F.col(_SRC) == 1) | F.coalesce(
            F.col(f"{ORDER}.stage") == F.col("_best_in.stage"), F.lit(False))
        ranked = both.withColumn("_rank", F.row_number().over(
            per_key.orderBy(contends.desc(), F.col(ORDER).desc(), F.col(_SRC).desc())))
        merged = ranked.where(F.col("_rank") == 1).select(*self.spec.columns, ORDER, *self.partition_columns)
        self._write(merged, new_table=fresh)
        if fresh:
            self._record_layout()
            self._exists = True
        else:
            rows.unpersist()
        return touched


def seed_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows of a stored table, marked as older than any delivered record."""
    return df.select(*columns, stored_order().alias(ORDER))


__all__ = ["BUCKET", "PERIOD", "KeyedTable", "bucket_count", "seed_rows", "write_order"]
