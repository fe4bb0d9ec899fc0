"""Reports over the message log and over catalogue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.latest import ORDER, keep_last, line_order

POSITION = ("topic", "partition", "offset")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies at one position are equal."""
    return df.dropDuplicates(list(POSITION))


def duplicate_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct positions, copies and producer resends.

    A position is a resend when its non-null key and value both equal those of
    a smaller offset of the same partition, so each (key, value) group with p
    positions holds p - 1 resends. Three aggregations, each reducing the next.
    """
    per_position = (messages.groupBy(*POSITION)
                    .agg(F.count("*").alias("_rows"), F.max("key").alias("key"),
                         F.max("value").alias("value")))
    per_event = (per_position.groupBy("topic", "partition", "key", "value")
                 .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_positions")))
    resent = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(), F.col("_positions") - 1)
    return (per_event.groupBy("topic", "partition")
            .agg(F.sum("_rows").cast("bigint").alias("n_rows"),
                 F.sum("_positions").cast("bigint").alias("n_positions"),
                 F.coalesce(F.sum(resent), F.lit(0)).cast("bigint").alias("n_resent"))
            .select("topic", "partition", "n_rows", "n_positions",
                    (F.col("n_rows") - F.col("n_positions")).alias("n_copies"), "n_resent"))


def lateness_by_hour(decoded: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per UTC hour of arrival: messages, late ones, early ones and the largest lag."""
    # A message may carry any 64-bit time, so the difference needs more room than 64 bits.
    lag = F.unix_millis("arrival").cast("decimal(20,0)") - F.col("timestamp").cast("decimal(20,0)")
    # UTC hour from the epoch value, whatever the session time zone
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("arrival") / 3600) * 3600)
    return (distinct_positions(decoded).select(hour_start.alias("hour_start"), lag.alias("lag_ms"))
            .groupBy("hour_start")
            .agg(F.count("*").alias("n"), F.count_if(F.col("lag_ms") > late_ms).alias("n_late"),
                 F.count_if(F.col("lag_ms") < 0).alias("n_ahead"), F.least(F.max("lag_ms"), F.lit(2 ** 63 - 1)).cast("bigint").alias("max_lag_ms")))


def delivery_diff(parsed_lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Classify each delivered movie as new, changed or same against the catalogue."""
    last = keep_last(parsed_lines.withColumn(ORDER, line_order()), ["movie_id"])
    stored = movies.select("movie_id", F.col("title").alias("_title"),
                           F.col("categories").alias("_categories"), F.lit(True).alias("_known"))
    joined = last.join(stored, "movie_id", "left")
    title_changed = ~F.col("title").eqNullSafe(F.col("_title"))
    cats_changed = ~F.col("categories").eqNullSafe(F.col("_categories"))
    known = F.col("_known").isNotNull()
    return joined.select(
        "movie_id",
        F.when(~known, F.lit("new")).when(title_changed | cats_changed, F.lit("changed"))
        .otherwise(F.lit("same")).alias("status"),
        F.when(known, title_changed).alias("title_changed"),
        F.when(known, cats_changed).alias("categories_changed"))


def mean_stamped(decoded: DataFrame, at_ms: int) -> DataFrame:
    """Mean rating per movie (exact copies once), stamped with ``at_ms``."""
    return (distinct_positions(decoded).groupBy("movie_id")
            .agg(F.avg("rating").alias("average_rating"))
            .select("movie_id", "average_rating", F.lit(at_ms).cast("bigint").alias("timestamp")))


def value_versions(decoded: DataFrame) -> DataFrame:
    """One row per value that a (movie, user) rating took on, in the order of the log.

    A message opens a version if its rating or time differs from the message
    before it. Copies of a message follow it directly and so open none.
    """
    log_order = Window.partitionBy("movie_id", "user_id").orderBy("arrival", "topic", "partition", "offset")
    value = F.struct("rating", "timestamp")
    opened = decoded.withColumn("before", F.lag(value).over(log_order)).where(~F.col("before").eqNullSafe(value))
    return opened.select(
        "movie_id", "user_id", F.row_number().over(log_order).alias("version"), "rating", "timestamp",
        F.col("arrival").alias("valid_from"), F.lead("arrival").over(log_order).alias("valid_to"))
