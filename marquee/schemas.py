"""Schemas and primary keys of the tables the jobs read and write.

Ids are BIGINT, ratings FLOAT and stored times BIGINT in the unit in which
they were written (epoch seconds from files, epoch milliseconds from the live
stream). Means are DOUBLE. A category set is an ARRAY<STRING> kept distinct
and sorted, null when empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CATEGORIES = ArrayType(StringType())

MOVIES = TableSpec("movies", _struct(
    ("movie_id", LongType()), ("title", StringType()), ("categories", CATEGORIES),
), ("movie_id",))

RATING_BY_MOVIE = TableSpec("rating_by_movie", _struct(
    ("movie_id", LongType()), ("user_id", LongType()),
    ("rating", FloatType()), ("timestamp", LongType()),
), ("movie_id", "user_id"))

RATINGS_BY_USER = TableSpec("ratings_by_user", _struct(
    ("user_id", LongType()), ("movie_id", LongType()),
    ("rating", FloatType()), ("timestamp", LongType()),
), ("user_id", "movie_id"))

MOVIES_WITH_RATINGS = TableSpec("movies_with_ratings", _struct(
    ("movie_id", LongType()), ("categories", CATEGORIES), ("title", StringType()),
    ("user_id", LongType()), ("rating", FloatType()), ("timestamp", LongType()),
), ("movie_id", "user_id"))

MOVIE_SUMMARY = TableSpec("movies_average_ratings", _struct(
    ("movie_id", LongType()), ("title", StringType()), ("categories", CATEGORIES),
    ("avg_rating", DoubleType()), ("max_rating", FloatType()),
), ("movie_id",))

MOVIES_LIST_RATINGS = TableSpec("movies_list_ratings", _struct(
    ("movie_id", LongType()), ("ratings", ArrayType(DoubleType())),
), ("movie_id",))

MOVIES_BY_CATEGORY = TableSpec("movies_by_category", _struct(
    ("category", StringType()), ("movie_id", LongType()), ("title", StringType()),
), ("category", "movie_id"))

AVERAGE_RATING = TableSpec("average_rating", _struct(
    ("movie_id", LongType()), ("timestamp", LongType()),
    ("average_rating", DoubleType()), ("n", LongType()),
), ("movie_id", "timestamp"))

MESSAGES = _struct(
    ("key", StringType()), ("value", StringType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
)

TEXT_LINES = _struct(("file", StringType()), ("line_no", LongType()), ("line", StringType()))

PROFILE_LINES = _struct(("line", StringType()))

PROFILE = _struct(
    ("age", LongType()), ("bio", StringType()), ("name", StringType()),
    ("prefs", _struct(("categories", ArrayType(StringType())), ("newsletter", BooleanType()))),
    ("user_id", LongType()),
)

DECODED_MESSAGES = _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("arrival", TimestampType()), ("user_id", LongType()), ("movie_id", LongType()),
    ("rating", FloatType()), ("timestamp", LongType()),
)

#: Decoded messages with their UTC arrival date and hour.
ARCHIVED_MESSAGES = StructType([
    *DECODED_MESSAGES.fields, StructField("arrival_date", DateType()), StructField("arrival_hour", IntegerType())])

TOPICS = ("ratings", "ratings-replay")

CATEGORY_AVERAGE = TableSpec("category_average_rating", _struct(
    ("category", StringType()), ("timestamp", LongType()),
    ("average_rating", DoubleType()), ("n", LongType()),
), ("category", "timestamp"))

WINDOW_COUNTS = TableSpec("window_counts", _struct(
    ("timestamp", LongType()), ("n_ratings", LongType()), ("n_movies", LongType()),
), ("timestamp",))

TOPIC_SLOT_COUNTS = TableSpec("topic_slot_counts", _struct(
    ("batch_id", LongType()), ("slot", LongType()), ("topic", StringType()),
    ("n_rows", LongType()), ("n_messages", LongType()), ("n_rejected", LongType()),
), ("batch_id", "slot", "topic"))

#: Sketches of the users that one micro-batch brought to each slot of time.
SLOT_USERS = TableSpec("slot_users", _struct(
    ("batch_id", LongType()), ("slot", LongType()), ("users", BinaryType()),
), ("batch_id", "slot"))

UNMATCHED_RATINGS = TableSpec("unmatched_ratings", _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("user_id", LongType()), ("movie_id", LongType()), ("rating", FloatType()),
    ("timestamp", LongType()),
), ("topic", "partition", "offset"))

REJECTED_MESSAGES = TableSpec("rejected_messages", _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()), ("arrival", TimestampType()),
    ("key", StringType()), ("value", StringType()), ("reason", StringType()),
), ("topic", "partition", "offset"))

ACCOUNT_RECORDS = _struct(
    ("user_id", LongType()), ("source", StringType()), ("record", StringType()), ("file", StringType()),
    ("line_no", LongType()), ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("movie_id", LongType()), ("rating", FloatType()), ("timestamp", LongType()),
)

PUBLISHED_SETS = TableSpec("published_sets", _struct(("name", StringType()), ("folder", StringType())), ("name",))

SESSION_SLOTS = TableSpec("session_slots", _struct(
    ("batch_id", LongType()), ("user_id", LongType()), ("slot", LongType()), ("movie_id", LongType()),
    ("first", TimestampType()), ("last", TimestampType()), ("n", LongType()),
), ("batch_id", "user_id", "slot", "movie_id"))

DISTINCT_MESSAGES = TableSpec("distinct_messages", MESSAGES, ("topic", "partition", "offset"))

MOVIE_BUCKET_STATS = TableSpec("movie_bucket_stats", _struct(
    ("movie_id", LongType()), ("part", IntegerType()), ("n_rows", LongType()),
    ("n_ratings", LongType()), ("rating_sum", DoubleType()), ("max_rating", FloatType()),
), ("movie_id", "part"))

MOVIE_SUMMARY_TEXT = TableSpec("movie_summary_text", _struct(
    ("movie_id", LongType()), ("title", StringType()), ("categories", StringType()), ("genres", StringType()),
    ("avg_rating", DoubleType()), ("max_rating", FloatType()),
), ("movie_id",))
