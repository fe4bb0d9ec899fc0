"""Corrections of stored ratings: undo a replay, recover rejected messages, merge movies entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import trim_blank
from marquee.operators import parsing
from marquee.operators.accounts import FIRST_MILLISECONDS
from marquee.operators.latest import ORDER, STAGE_MESSAGES, keep_last
from marquee.schemas import RATING_BY_MOVIE

KEY = list(RATING_BY_MOVIE.key)


def from_topic(topic: str) -> Column:
    """True for a stored change that a message of ``topic`` made."""
    return (F.col(f"{ORDER}.stage") == STAGE_MESSAGES) & (F.col(f"{ORDER}.name") == topic)


def undone_ratings(changes: DataFrame, unwanted: Column) -> DataFrame:
    """Ratings that differ once the ``unwanted`` changes are ignored, with the value before and after.

    Only keys with an unwanted change are looked at. The last change and the last
    wanted one of a key come from the same aggregation.
    """
    touched = changes.where(unwanted).select(*KEY).distinct()
    value = F.struct("rating", "timestamp")
    last = changes.join(touched, KEY, "left_semi").groupBy(*KEY).agg(
        F.max_by(value, ORDER).alias("undone"), F.max_by(value, F.when(~unwanted, F.col(ORDER))).alias("kept"))
    return last.where(~F.col("undone").eqNullSafe(F.col("kept"))).select(
        *KEY, F.when(F.col("kept").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("undone.rating").alias("undone_rating"), F.col("undone.timestamp").alias("undone_timestamp"),
        "kept.rating", "kept.timestamp")


def recover_single_colons(rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rejected messages into those that decode once each ':' is read as '::', and the rest.

    The first are typed ratings as ``decode_messages`` returns them, the rest
    rejected messages as they were. A message that holds a '::' is never changed.
    """
    value = F.col("value")
    mended = F.when(~F.contains(value, F.lit("::")), F.replace(value, F.lit(":"), F.lit("::")))
    messages = rejected.select("topic", "partition", "offset", F.col("arrival").alias("timestamp"), "key",
                               value.alias("sent"), F.col("reason").alias("sent_reason"), mended.alias("value"))
    classified = parsing.classify_messages(messages)
    rest = parsing.rejected(classified, ["topic", "partition", "offset", F.col("timestamp").alias("arrival"), "key",
                                         F.col("sent").alias("value"), F.col("sent_reason").alias("reason")])
    return parsing.valid(classified, parsing.decoded_columns()), rest


def same_movies(movies: DataFrame) -> DataFrame:
    """Movies entered more than once: the lowest id with its title, the other ids and all categories.

    Titles count as equal when only case and outer blanks differ. Blank titles match nothing.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set("categories")))))
    return (movies.withColumn("same", F.lower(trim_blank(F.col("title")))).where("same <> ''").groupBy("same")
            .agg(F.min("movie_id").alias("id"), F.array_sort(F.collect_set("movie_id")).alias("ids"),
                 F.min_by("title", "movie_id").alias("title"), names.alias("names"))
            .where(F.size("ids") > 1)
            .select(F.col("id").alias("movie_id"), F.array_remove("ids", F.col("id")).alias("merged_ids"), "title",
                    F.when(F.size("names") > 0, F.col("names")).alias("categories")))


def merged_movies(movies: DataFrame, merged: DataFrame) -> DataFrame:
    """The catalogue with each group of ``same_movies`` as one movie."""
    replaced = _new_ids(merged).select("movie_id")
    return movies.join(replaced, "movie_id", "left_anti").select("movie_id", "title", "categories").unionByName(
        merged.select("movie_id", "title", "categories"))


def moved_ratings(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored ratings under the ids that stay; of a user's several ratings of one movie the latest, then the lowest old id.

    Ratings of all other movies pass through without being compared.
    """
    ids = _new_ids(merged)
    # Any 64-bit time must fit once it is in milliseconds.
    time = F.col("timestamp").cast("decimal(20,0)")
    millis = F.when(time >= FIRST_MILLISECONDS, time).otherwise(time * 1000)
    moved = ratings.join(ids, "movie_id").withColumn(ORDER, F.struct(millis.alias("t"), (-F.col("movie_id")).alias("id")))
    last = keep_last(moved.drop("movie_id").withColumnRenamed("new_id", "movie_id"), KEY)
    return (ratings.join(ids, "movie_id", "left_anti").select(*RATING_BY_MOVIE.columns)
            .unionByName(last.select(*RATING_BY_MOVIE.columns)))


def _new_ids(merged: DataFrame) -> DataFrame:
    return merged.select(F.col("movie_id").alias("new_id"),
                         F.explode(F.concat(F.array("movie_id"), "merged_ids")).alias("movie_id"))
