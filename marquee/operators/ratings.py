"""Per-movie, per-user and per-category rating statistics and catalogue joins.

Aggregations run before joins wherever the result allows it: ratings are
reduced to one row per movie (or user) with map-side partial aggregation, and
only that reduced side meets the catalogue. A blockbuster movie or a very
active user therefore costs one partial row per map task, not a hot reducer.
Catalogue joins carry no hint: the catalogue does not grow with the ratings,
and Spark's size check (``autoBroadcastJoinThreshold`` and adaptive
execution) broadcasts it when it is small and falls back to a shuffle join
when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATING_COLUMNS = ("movie_id", "user_id", "rating", "timestamp")


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean (DOUBLE) and highest rating per movie id; nulls ignored."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.max("rating").alias("max_rating"))


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The movie summary table: rating statistics of each rated catalogue movie."""
    stats = rating_stats(ratings.select("movie_id", "rating"))
    return (stats.join(movies.select("movie_id", "title", "categories"), "movie_id", "inner")
            .select("movie_id", "title", "categories", "avg_rating", "max_rating"))


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating of a catalogue movie with the movie's title and categories."""
    return (ratings.join(movies.select("movie_id", "categories", "title"), "movie_id", "inner")
            .select("movie_id", "categories", "title", "user_id", "rating", "timestamp"))


def unmatched(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose movie is not in the catalogue."""
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(*RATING_COLUMNS)


def unrated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies without any rating row (a null rating still counts as a row)."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "categories")


def by_user(ratings: DataFrame) -> DataFrame:
    """The same ratings with user-first column order, for the table keyed by user."""
    return ratings.select("user_id", "movie_id", "rating", "timestamp")


def rating_lists(ratings: DataFrame, movies: DataFrame, user_range: int = 1 << 16) -> DataFrame:
    """Each catalogue movie's non-null ratings as DOUBLE, ordered by user id.

    Built in two steps so that sorting a blockbuster's ratings is spread over
    many tasks: ratings are first collected and sorted per (movie, range of
    user ids), then the sorted pieces of a movie are put in range order and
    concatenated. Only the final list of one movie has to sit in one row.
    """
    known = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    pieces = (known.select("movie_id", "user_id", "rating",
                           F.floor(F.col("user_id") / F.lit(user_range)).alias("_range"))
              .groupBy("movie_id", "_range")
              .agg(F.array_sort(F.collect_list(F.when(
                  F.col("rating").isNotNull(),
                  F.struct("user_id", F.col("rating").cast("double").alias("rating"))))).alias("_piece")))
    return (pieces.groupBy("movie_id")
            .agg(F.array_sort(F.collect_list(F.struct("_range", "_piece"))).alias("_pieces"))
            .select("movie_id", F.transform(
                F.flatten(F.transform("_pieces", lambda p: p["_piece"])),
                lambda r: r["rating"]).alias("ratings")))


def user_summary(ratings: DataFrame) -> DataFrame:
    """Per user: number of non-null ratings and their mean, lowest and highest."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, the number of non-null ratings in each whole-number bucket."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id", F.floor("rating").cast("int").alias("bucket"))
            .agg(F.count("*").alias("n")))


def _movie_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("_sum"),
        F.avg("rating").alias("avg_rating"))


def category_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per category: rated movies, non-null ratings and their mean.

    Ratings are reduced to one row per movie before the catalogue join, and a
    movie's row then fans out to its few categories.
    """
    per_movie = _movie_counts(ratings.select("movie_id", "rating"))
    joined = per_movie.join(movies.select("movie_id", "categories"), "movie_id", "inner")
    exploded = joined.select("movie_id", "n_ratings", "_sum",
                             F.explode(F.array_distinct("categories")).alias("category"))
    return (exploded.groupBy("category")
            .agg(F.count("*").alias("n_movies"), F.sum("n_ratings").alias("n_ratings"),
                 F.sum("_sum").alias("_sum"))
            .select("category", "n_movies", "n_ratings",
                    (F.col("_sum") / F.when(F.col("n_ratings") > 0, F.col("n_ratings")))
                    .cast("double").alias("avg_rating")))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank.

    ``orderBy().limit(k)`` plans a distributed top-k (TakeOrderedAndProject);
    only k rows ever reach the final ranking step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """Best mean rating among catalogue movies with at least ``min_ratings`` ratings."""
    counts = _movie_counts(ratings.select("movie_id", "rating")).where(
        F.col("n_ratings") >= min_ratings)
    cands = counts.join(movies.select("movie_id", "title"), "movie_id", "inner")
    return _ranked(cands, [F.col("avg_rating").desc(), F.col("movie_id").asc()], k).select(
        "rank", "movie_id", "title", F.col("avg_rating").cast("double").alias("avg_rating"), "n_ratings")


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Catalogue movies with the most non-null ratings."""
    counts = (ratings.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"))
              .where(F.col("n_ratings") > 0))
    cands = counts.join(movies.select("movie_id", "title"), "movie_id", "inner")
    return _ranked(cands, [F.col("n_ratings").desc(), F.col("movie_id").asc()], k).select(
        "rank", "movie_id", "title", "n_ratings")


def ratings_by_age_group(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Users, ratings and mean rating per age decade.

    A user's age is the one age from 1 to 120 that all of the user's profile
    rows agree on; users with conflicting or no such age are left out.
    """
    ages = (profiles.where(F.col("user_id").isNotNull() & F.col("age").between(1, 120))
            .groupBy("user_id").agg(F.min("age").alias("_lo"), F.max("age").alias("_hi"))
            .where(F.col("_lo") == F.col("_hi"))
            .select("user_id", (F.floor(F.col("_lo") / 10) * 10).cast("bigint").alias("age_group")))
    per_user = ratings.groupBy("user_id").agg(
        F.count("rating").alias("_n"), F.sum("rating").alias("_sum"))
    joined = ages.join(per_user, "user_id", "left")
    return (joined.groupBy("age_group")
            .agg(F.count("*").alias("n_users"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                 F.sum("_sum").alias("_sum"))
            .select("age_group", "n_users", "n_ratings",
                    (F.col("_sum") / F.when(F.col("n_ratings") > 0, F.col("n_ratings")))
                    .cast("double").alias("avg_rating")))
