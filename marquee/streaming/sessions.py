"""Sessions of activity per user.

Time is cut into slots as long as the pause that ends a session, so whatever
a user does within a slot belongs to one session. Micro-batches append what
they add to each slot, and sessions are joined from slots when they are read. A
late message can thus join two sessions, and even a user who never pauses costs
one row per slot and movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import parsing
from marquee.operators.latest import batch_order
from marquee.sources.changes import ChangeTable
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import EVERY_SECOND, skip_empty, start_batches


def slots_of(decoded: DataFrame, pause_s: int) -> DataFrame:
    """Per user, slot and movie: first and last arrival and number of ratings."""
    slot = F.floor(F.unix_micros("arrival") / F.lit(pause_s * 1_000_000)).alias("slot")
    return decoded.groupBy("user_id", slot, "movie_id").agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last"), F.count("*").alias("n"))


def sessions_from_slots(slots: DataFrame, pause_s: int) -> DataFrame:
    """Sessions, open ones included: user_id, session_start, session_end, n_ratings, n_movies."""
    whole = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    user = Window.partitionBy("user_id").orderBy("slot")
    begins = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user)) > pause_s * 1_000_000
    start = F.last(F.when(F.coalesce("begins", F.lit(True)), F.col("first")), ignorenulls=True).over(user)
    placed = whole.withColumn("begins", begins).select("user_id", "slot", start.alias("session_start"))
    return (slots.join(placed, ["user_id", "slot"]).groupBy("user_id", "session_start", "movie_id")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("n_ratings"), F.count("*").alias("n_movies")))


def start_sessions(messages: DataFrame, slots: ChangeTable, seen: SeenPositions, checkpoint: str, pause_s: int = 600,
                   trigger=EVERY_SECOND) -> StreamingQuery:
    """Append the slots of each micro-batch's new messages to ``slots``."""
    slots.ensure()

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.unseen(batch, batch_id) as fresh:
            rows = slots_of(parsing.decode_messages(fresh), pause_s).withColumn("batch_id", F.lit(batch_id))
            slots.upsert(rows, order=batch_order(batch_id))

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")
