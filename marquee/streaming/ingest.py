"""Rating ingest: decode each micro-batch and upsert it into keyed tables.

* ``ingest_ratings`` keeps ``rating_by_movie`` current.
* ``ingest_enriched`` joins each micro-batch to the catalogue, held for the
  life of the query, keeps the enriched table current and sends ratings of
  unknown movies to a side table.
* ``maintain_summary`` also refreshes the movie summary for the movies a
  micro-batch touched.

Every record carries its log position as write order, so the tables end the
same however the log is cut into micro-batches and after any restart.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import parsing
from marquee.operators.joins import broadcast_if_small
from marquee.operators.latest import ORDER, STAGE_BATCHES, batch_order, message_order, write_order
from marquee.schemas import RATING_BY_MOVIE, REJECTED_MESSAGES
from marquee.sources.changes import ChangeTable
from marquee.sources.keyed import BUCKET, KeyedTable
from marquee.streaming.runner import EVERY_SECOND, skip_empty, start_batches

log = logging.getLogger(__name__)

RATING_COLUMNS = RATING_BY_MOVIE.columns

UNMATCHED_COLUMNS = ["topic", "partition", "offset", "user_id", "movie_id", "rating", "timestamp"]


def write_quarantine(rejected: DataFrame, path: str | None, batch_id: int) -> None:
    """Append a micro-batch's rejected messages to the quarantine table at ``path``."""
    if path:
        quarantined(rejected.sparkSession, path).upsert(rejected, order=batch_order(batch_id))


def quarantined(spark: SparkSession, path: str) -> ChangeTable:
    """The rejected messages at ``path``, each log position once, however often its micro-batch was repeated."""
    return ChangeTable(spark, path, REJECTED_MESSAGES)


def write_preview(batch: DataFrame, n: int, path: str | None, batch_id: int) -> None:
    """Log the first ``n`` rows of a micro-batch and append them beside the main write."""
    if n <= 0:
        return
    sample = batch.limit(n)
    for row in sample.collect():
        log.info("batch %s: %s", batch_id, row.asDict())
    if path:
        sample.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)


def decode_batch(classified: DataFrame, quarantine: str | None, batch_id: int) -> DataFrame:
    """The decoded messages of a classified micro-batch; the others go to the quarantine table at ``quarantine``, if given.

    Both come from ``classified``: pass it persisted to parse each message once.
    """
    write_quarantine(parsing.rejected(classified, parsing.rejected_message_columns()), quarantine, batch_id)
    return parsing.valid(classified, parsing.decoded_columns())


def ingest_ratings(messages: DataFrame, table: KeyedTable | ChangeTable, checkpoint: str,
                   quarantine: str | None = None, trigger=EVERY_SECOND, preview: int = 0,
                   preview_path: str | None = None, summary: "SummaryUpkeep | None" = None) -> StreamingQuery:
    """Decode the message stream and upsert every micro-batch into ``table``.

    A ``ChangeTable`` takes small batches at a cost that doesn't grow with the
    table. ``summary`` needs a ``KeyedTable``, whose buckets it follows.
    """
    table.ensure()

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = parsing.classify_messages(batch).persist()
        try:
            write_preview(classified.select(*batch.columns), preview, preview_path, batch_id)
            decoded = decode_batch(classified, quarantine, batch_id)
            touched = table.upsert(decoded.select(*RATING_COLUMNS, message_order().alias(ORDER)))
            if summary is not None:
                summary.refresh(touched, decoded.select("movie_id").distinct(), batch_id)
        finally:
            classified.unpersist()

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


def ingest_enriched(spark: SparkSession, messages: DataFrame, movies: DataFrame, table: ChangeTable,
                    unmatched: ChangeTable, checkpoint: str, quarantine: str | None = None,
                    trigger=EVERY_SECOND) -> StreamingQuery:
    """Join each micro-batch to the catalogue and upsert it into the enriched table.

    The catalogue is held for the life of the query: pass ``movies``
    persisted (and unpersist it once the query has stopped); it is then
    broadcast to every micro-batch when its size allows. Restart the query to
    pick up catalogue changes. Ratings of movies missing from it are written
    to ``unmatched`` keyed by log position and are not retried.
    """
    catalogue = movies.select("movie_id", "categories", "title")
    catalogue_side = broadcast_if_small(catalogue)
    ids_side = broadcast_if_small(catalogue.select("movie_id"))
    table.ensure()
    unmatched.ensure()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            decoded = decode_batch(parsing.classify_messages(batch), quarantine, batch_id).withColumn(ORDER, message_order()).persist()
            matched = decoded.join(catalogue_side, "movie_id", "inner")
            table.upsert(matched.select(*table.spec.columns, ORDER))
            missing = decoded.join(ids_side, "movie_id", "left_anti")
            unmatched.upsert(missing.select(*UNMATCHED_COLUMNS, ORDER))
            decoded.unpersist()
        finally:
            batch.unpersist()

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


class SummaryUpkeep:
    """Keeps the movie summary table equal to the summary of the rating table.

    The rating table is bucketed by a hash of (movie, user), and an upsert
    rewrites whole buckets. For every bucket a micro-batch rewrote, the
    per-(movie, bucket) partial statistics (rows, ratings, sum, max) are
    recomputed from that bucket alone and upserted into a partials table; the
    summary rows of the movies the batch touched are then re-totalled from
    their partials. The work per batch follows the buckets the upsert already
    rewrote, never the whole history of a popular movie, and recomputing from
    table contents keeps it idempotent when a batch is replayed.
    """

    def __init__(self, ratings: KeyedTable, movies: DataFrame, summary: KeyedTable, partials: KeyedTable):
        self.ratings = ratings
        self.movies = movies.select("movie_id", "title", "categories")
        self.summary = summary
        self.partials = partials

    def _partials(self, buckets: list[int] | None) -> DataFrame:
        return (self.ratings.read_buckets(buckets)
                .groupBy("movie_id", F.col(BUCKET).alias("part"))
                .agg(F.count("*").alias("n_rows"), F.count("rating").alias("n_ratings"),
                     F.sum("rating").alias("rating_sum"), F.max("rating").alias("max_rating")))

    def _summary_rows(self, partials: DataFrame) -> DataFrame:
        totals = partials.groupBy("movie_id").agg(
            F.sum("n_ratings").alias("n"), F.sum("rating_sum").alias("s"), F.max("max_rating").alias("max_rating"))
        return (totals.join(self.movies, "movie_id", "inner")
                .select("movie_id", "title", "categories",
                        (F.col("s") / F.when(F.col("n") > 0, F.col("n"))).cast("double").alias("avg_rating"),
                        "max_rating"))

    def initialize(self) -> None:
        """Build the partials and the summary, both new, from the whole rating table."""
        self.partials.create(self._partials(None))
        self.summary.create(self._summary_rows(self.partials.read()))

    def refresh(self, touched_buckets: list[int], touched_movies: DataFrame, batch_id: int) -> None:
        order = write_order(STAGE_BATCHES, t=F.lit(batch_id))
        self.partials.upsert(self._partials(touched_buckets), order=order)
        movies = broadcast_if_small(touched_movies)
        current = self.partials.read().join(movies, "movie_id", "left_semi")
        self.summary.upsert(self._summary_rows(current), order=order)
