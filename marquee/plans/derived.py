"""The tables derived from stored ratings and the catalogue: rebuilt as one set, and cleared of erased users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as ops
from marquee.operators.search import by_category
from marquee.plans.ratings import MOVIE_RATING_SUMMARY_SQL
from marquee.schemas import (
    MOVIE_SUMMARY, MOVIES_BY_CATEGORY, MOVIES_LIST_RATINGS, MOVIES_WITH_RATINGS, RATING_BY_MOVIE, RATINGS_BY_USER,
)
from marquee.session import new_run_folder
from marquee.sources.table_sets import TableSet
from marquee.sources.tables import read_table

#: Name and key of each derived table.
DERIVED = {
    "movies_with_ratings": MOVIES_WITH_RATINGS.key,
    "ratings_by_user": RATINGS_BY_USER.key,
    "movie_rating_summary": MOVIE_SUMMARY.key,
    "movies_list_ratings": MOVIES_LIST_RATINGS.key,
    "movies_by_category": MOVIES_BY_CATEGORY.key,
}
STORED = "rating_by_movie"


def derived_tables(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    return {
        "movies_with_ratings": ops.enrich(ratings, movies),
        "ratings_by_user": ops.by_user(ratings),
        "movie_rating_summary": ops.movie_summary(ratings, movies),
        "movies_list_ratings": ops.rating_lists(ratings, movies),
        "movies_by_category": by_category(movies),
    }


def rebuild(tables: TableSet, ratings: DataFrame, movies: DataFrame) -> None:
    """Publish the stored ratings and all tables derived from them as one set."""
    made = {name: (rows, DERIVED[name]) for name, rows in derived_tables(ratings, movies).items()}
    tables.publish({STORED: (ratings.select(*RATING_BY_MOVIE.columns), RATING_BY_MOVIE.key), **made})


def erase_users(tables: TableSet, movies: DataFrame, user_ids: Sequence[int]) -> None:
    """Publish a set in which no table holds or reflects a rating by the given users.

    Rows of other users are copied. Lists and summaries are worked out anew for
    the movies that an erased user rated, and copied for all others. The set
    before keeps its files until its folder is removed.
    """
    erased = F.col("user_id").isin([int(u) for u in set(user_ids)])
    ratings = tables.read(STORED)
    touched = ratings.where(erased).select("movie_id").distinct()
    left = ratings.where(~erased)
    again = derived_tables(left.join(touched, "movie_id", "left_semi"), movies.join(touched, "movie_id", "left_semi"))
    new = {STORED: left, **{name: tables.read(name).where(~erased) for name in ("movies_with_ratings", "ratings_by_user")}}
    for name in ("movie_rating_summary", "movies_list_ratings"):
        new[name] = tables.read(name).join(touched, "movie_id", "left_anti").unionByName(again[name])
    new["movies_by_category"] = tables.read("movies_by_category")
    tables.publish({name: (rows, {STORED: RATING_BY_MOVIE.key, **DERIVED}[name]) for name, rows in new.items()})


def _built(spark: SparkSession, data_dir: str, name: str) -> TableSet:
    tables = TableSet(spark, new_run_folder(spark, name))
    rebuild(tables, read_table(spark, data_dir, "rating_by_movie"), read_table(spark, data_dir, "movies"))
    return tables


def rebuild_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five derived tables as one set and report rows and movies of each, as written."""
    tables = _built(spark, data_dir, "rebuild_derived_tables")
    report = None
    for name in DERIVED:
        row = tables.read(name).agg(F.count("*").alias("n_rows"), F.count_distinct("movie_id").alias("n_movies")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_movies")
        report = row if report is None else report.unionByName(row)
    return report


def erase_user_ratings(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (7, 15000001)) -> DataFrame:
    """Erase users from the stored ratings and all derived tables; returns the movie summary without them."""
    tables = _built(spark, data_dir, "erase_user_ratings")
    erase_users(tables, read_table(spark, data_dir, "movies"), user_ids)
    return tables.read("movie_rating_summary")


# Expected-result SQL (DuckDB dialect).

ERASE_USER_RATINGS_SQL = f"""
WITH rating_by_movie AS (SELECT * FROM main.rating_by_movie WHERE user_id NOT IN (7, 15000001))
{MOVIE_RATING_SUMMARY_SQL}
"""

REBUILD_DERIVED_TABLES_SQL = """
WITH known AS (SELECT movie_id FROM rating_by_movie SEMI JOIN movies USING (movie_id)),
c AS (SELECT DISTINCT movie_id, unnest(categories) AS category FROM movies)
SELECT 'movies_with_ratings' AS table_name, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies FROM known
UNION ALL SELECT 'ratings_by_user', count(*), count(DISTINCT movie_id) FROM rating_by_movie
UNION ALL SELECT 'movie_rating_summary', count(DISTINCT movie_id), count(DISTINCT movie_id) FROM known
UNION ALL SELECT 'movies_list_ratings', count(DISTINCT movie_id), count(DISTINCT movie_id) FROM known
UNION ALL SELECT 'movies_by_category', count(*), count(DISTINCT movie_id) FROM c
"""
