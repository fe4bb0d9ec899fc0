"""Windowed aggregates over the rating log.

Windows have a length and a slide and are aligned to the epoch: a window
ending at E holds times in [E - length, E), and E is reported in epoch
milliseconds. Exact copies of a log position are dropped (resent events at a
new position still count).

A micro-batch adds up its new messages per slot, a stretch of time as long as
the slide, and appends the sums. Windows are added up from slots when they are
read. So a late message just adds to its slot, no message is lost in whatever
order the log is read, and nothing but the intervals of seen positions is kept
between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from marquee.operators import parsing
from marquee.operators.latest import batch_order
from marquee.schemas import TableSpec
from marquee.sources.changes import ChangeTable
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import EVERY_SECOND, skip_empty, start_batches

#: Sketches of users have 2 to this power of registers, for a standard error of about 1.1 %.
SKETCH_BITS = 13

#: How much of a key's time one task handles together, in lengths of a window.
STRETCH = 100


def exactly_once(decoded: DataFrame) -> DataFrame:
    """A decoded log without copies of a position."""
    return decoded.dropDuplicates(["topic", "partition", "offset"])


def slot_of(time_ms: Column, slide_s: int) -> Column:
    """The start (epoch ms) of the slot that holds a time, which may be any 64-bit number; null where it doesn't fit."""
    return F.try_subtract(time_ms, F.pmod(time_ms, F.lit(slide_s * 1000)))


def window_ends(length_s: int, slide_s: int) -> Column:
    """The ends of all windows that hold a slot; null where one doesn't fit."""
    return F.array(*(F.try_add("slot", F.lit(slide_s * 1000 * (i + 1))) for i in range(length_s // slide_s)))


def slot_sums(rows: DataFrame, keys: Sequence[str], time_ms: Column, slide_s: int) -> DataFrame:
    """Per key and slot: sum and number of ratings."""
    return (rows.select(*keys, "rating", slot_of(time_ms, slide_s).alias("slot")).where("slot is not null")
            .groupBy("slot", *keys).agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("n")))


def means_from_slots(sums: DataFrame, keys: Sequence[str], length_s: int, slide_s: int) -> DataFrame:
    """Mean rating and count per key and window. ``length_s`` is a multiple of ``slide_s``.

    A key's slots are sorted by time, and each gives the windows in which it is
    the last one. So tasks exchange and hold slots only, not the windows, of
    which there may be ``length_s / slide_s`` for each slot. A key's time is cut
    into stretches for different tasks; slots near a cut go to both sides.
    """
    slide_ms, slots = slide_s * 1000, length_s // slide_s
    number = F.col("number")  # slots and ends of windows are counted in slides since the epoch

    def stretch(end: Column) -> Column:
        return F.call_function("div", end, F.lit(STRETCH * slots))

    placed = sums.select(*keys, F.expr(f"slot div {slide_ms}").alias("number"), "rating_sum", "n").select(
        "*", F.explode(F.array_distinct(F.array(stretch(number + 1), stretch(number + slots)))).alias("stretch"))
    by_time = Window.partitionBy(*keys, "stretch").orderBy("number")
    windows = {}
    for i in range(1, slots + 1):
        held = by_time.rangeBetween(i - slots, Window.currentRow)
        windows[f"window_{i}"] = F.struct((number + i).alias("end"), F.sum("rating_sum").over(held).alias("rating_sum"),
                                          F.sum("n").over(held).alias("n"))
    following = F.coalesce(F.lead("number").over(by_time), number + slots)
    made = (placed.select(*keys, "stretch", following.alias("following"), *(w.alias(name) for name, w in windows.items()))
            .select(*keys, "stretch", "following", F.explode(F.array(*windows)).alias("window"))
            .select(*keys, "stretch", "following", "window.*"))
    return (made.where((F.col("end") <= F.col("following")) & (stretch(F.col("end")) == F.col("stretch")))
            .select(*keys, F.try_multiply("end", F.lit(slide_ms)).alias("timestamp"),
                    (F.col("rating_sum") / F.col("n")).alias("average_rating"), "n")
            .where("timestamp is not null"))


def mean_by_window(decoded: DataFrame, keys: Sequence[str] = ("movie_id",), time_ms: Column | None = None,
                   length_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Mean rating and count per key and window of a decoded log, copies of a position counted once.

    Windows are placed by arrival, or by ``time_ms`` (epoch milliseconds).
    """
    time_ms = F.unix_millis("arrival") if time_ms is None else time_ms
    return means_from_slots(slot_sums(exactly_once(decoded), keys, time_ms, slide_s), keys, length_s, slide_s)


def batch_sums_spec(keys: Sequence[StructField]) -> TableSpec:
    """Sums of one micro-batch per key and slot. The batch is part of the key, so a repeated one doesn't count twice."""
    fields = [StructField("batch_id", LongType()), StructField("slot", LongType()), *keys,
              StructField("rating_sum", DoubleType()), StructField("n", LongType())]
    return TableSpec("slot_sums", StructType(fields), ("batch_id", "slot", *(k.name for k in keys)))


def add_up_slots(messages: DataFrame, sums: ChangeTable, seen: SeenPositions, checkpoint: str,
                 summed: Callable[[DataFrame], DataFrame], trigger=EVERY_SECOND) -> StreamingQuery:
    """Append what ``summed`` makes of the new messages of each micro-batch to ``sums``."""
    sums.ensure()

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.unseen(batch, batch_id) as fresh:
            sums.upsert(summed(fresh).withColumn("batch_id", F.lit(batch_id)), order=batch_order(batch_id))

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


def start_user_sketches(messages: DataFrame, sketches: ChangeTable, checkpoint: str, slide_s: int = 5,
                        trigger=EVERY_SECOND) -> StreamingQuery:
    """Append a sketch of the users in each slot of every micro-batch to ``sketches``.

    Copies of a message don't change a sketch, so no positions are remembered.
    """
    sketches.ensure()

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = parsing.decode_messages(batch)
        rows = decoded.groupBy(slot_of(F.unix_millis("arrival"), slide_s).alias("slot")).agg(
            F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
        sketches.upsert(rows.withColumn("batch_id", F.lit(batch_id)), order=batch_order(batch_id))

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


def distinct_users_by_window(sketches: DataFrame, length_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Estimated distinct users per window, from the sketches of its slots."""
    slots = sketches.groupBy("slot").agg(F.hll_union_agg("users").alias("users"))
    return (slots.select("users", F.explode(window_ends(length_s, slide_s)).alias("timestamp"))
            .groupBy("timestamp").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_est")))


def window_counts(averages: DataFrame) -> DataFrame:
    """Per window end: ratings received and distinct movies rated, from the average table."""
    return averages.groupBy("timestamp").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count("*").alias("n_movies"))


def top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per window end, the k movies with most messages (ties by movie id), ranked from 1."""
    rank = F.row_number().over(Window.partitionBy("timestamp").orderBy(F.col("n").desc(), F.col("movie_id")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("timestamp", "rank", "movie_id", "n"))
