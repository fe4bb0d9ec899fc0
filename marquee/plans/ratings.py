"""Jobs over the stored rating table and the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as ops
from marquee.schemas import (
    MOVIE_SUMMARY, MOVIES_LIST_RATINGS, MOVIES_WITH_RATINGS, RATING_BY_MOVIE, RATINGS_BY_USER,
)
from marquee.session import new_run_folder
from marquee.sources.keyed import KeyedTable, bucket_count
from marquee.sources.tables import read_table, write_ordered


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_by_movie")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _write_ordered(spark: SparkSession, spec, df: DataFrame) -> DataFrame:
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema])
    return write_ordered(typed, f"{new_run_folder(spark, spec.name)}/{spec.name}", spec.key)


def _write(spark: SparkSession, spec, df: DataFrame, buckets: int | None, rows: DataFrame) -> DataFrame:
    """Write ``df`` as a keyed table; unless given, the number of buckets follows the ``rows`` it is made of."""
    buckets = buckets or bucket_count(rows.count(), least=8)
    table = KeyedTable(spark, f"{new_run_folder(spark, spec.name)}/{spec.name}", spec, buckets)
    table.create(df)
    return table.read()


def scan_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rating table with its declared schema."""
    return _ratings(spark, data_dir).select(*RATING_BY_MOVIE.columns)


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest rating of each rated catalogue movie, with its details."""
    return ops.movie_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def movie_rating_summary_table(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the movie summary table keyed by movie and return it."""
    return _write(spark, MOVIE_SUMMARY, movie_rating_summary(spark, data_dir), buckets, _movies(spark, data_dir))


def rating_avg_max_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest rating of every rated movie id, unknown movies included."""
    return ops.rating_stats(_ratings(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every catalogue rating with title and categories, in the order of its key."""
    return _write_ordered(spark, MOVIES_WITH_RATINGS, ops.enrich(_ratings(spark, data_dir), _movies(spark, data_dir)))


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ratings laid out by user and sorted by movie."""
    return _write_ordered(spark, RATINGS_BY_USER, ops.by_user(_ratings(spark, data_dir)))


def movies_list_ratings(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Write and return each catalogue movie's ratings as one list ordered by user."""
    return _write(spark, MOVIES_LIST_RATINGS,
                  ops.rating_lists(_ratings(spark, data_dir), _movies(spark, data_dir)), buckets, _ratings(spark, data_dir))


def lookup_movie_ratings(spark: SparkSession, data_dir: str, movie_id: int = 19) -> DataFrame:
    """All ratings of one movie with its details; the movie id is pushed into both scans."""
    wanted = F.col("movie_id") == F.lit(movie_id).cast("bigint")
    return ops.enrich(_ratings(spark, data_dir).where(wanted), _movies(spark, data_dir).where(wanted))


def lookup_movie_details(spark: SparkSession, data_dir: str, movie_ids: Sequence[int] = (19, 4111),
                         summary: DataFrame | None = None, lists: DataFrame | None = None) -> DataFrame:
    """Summary and full rating list of the given movies; unknown and unrated ids give no row.

    Reads the tables that :func:`movie_rating_summary_table` and
    :func:`movies_list_ratings` wrote; they are made when not given.
    """
    summary = movie_rating_summary_table(spark, data_dir) if summary is None else summary
    lists = movies_list_ratings(spark, data_dir) if lists is None else lists
    wanted = F.col("movie_id").isin(list(movie_ids))
    return summary.where(wanted).join(lists.where(wanted).select("movie_id", "ratings"), "movie_id", "left")


def user_ratings_lookup(spark: SparkSession, data_dir: str, user_id: int = 15000001,
                        by_user: DataFrame | None = None) -> DataFrame:
    """All ratings of one user, from ``by_user``, the table that :func:`ratings_by_user` wrote; it is made when not given."""
    table = ratings_by_user(spark, data_dir) if by_user is None else by_user
    return table.where(F.col("user_id") == F.lit(user_id).cast("bigint"))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies, ratings and mean rating per category."""
    return ops.category_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean, lowest and highest rating."""
    return ops.user_summary(_ratings(spark, data_dir))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings per whole-number bucket."""
    return ops.rating_histogram(_ratings(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """Best-rated catalogue movies with at least ``min_ratings`` ratings."""
    return ops.top_rated(_ratings(spark, data_dir), _movies(spark, data_dir), k, min_ratings)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Catalogue movies with the most ratings."""
    return ops.most_rated(_ratings(spark, data_dir), _movies(spark, data_dir), k)


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings of movies missing from the catalogue."""
    return ops.unmatched(_ratings(spark, data_dir), _movies(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies without a rating row."""
    return ops.unrated(_movies(spark, data_dir), _ratings(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables registered under their names) stating
# what each job above returns; the tests compare the jobs with it.

SCAN_RATING_TABLE_SQL = "SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie"

MOVIE_RATING_SUMMARY_SQL = """
SELECT r.movie_id, m.title, m.categories, avg(r.rating) AS avg_rating, max(r.rating) AS max_rating
FROM rating_by_movie r JOIN movies m USING (movie_id)
GROUP BY r.movie_id, m.title, m.categories
"""

RATING_AVG_MAX_PER_MOVIE_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, max(rating) AS max_rating
FROM rating_by_movie GROUP BY movie_id
"""

MOVIES_WITH_RATINGS_SQL = """
SELECT r.movie_id, m.categories, m.title, r.user_id, r.rating, r.timestamp
FROM rating_by_movie r JOIN movies m USING (movie_id)
"""

RATINGS_BY_USER_SQL = "SELECT user_id, movie_id, rating, timestamp FROM rating_by_movie"

MOVIES_LIST_RATINGS_SQL = """
SELECT r.movie_id,
       coalesce(list(r.rating::DOUBLE ORDER BY r.user_id) FILTER (WHERE r.rating IS NOT NULL),
                []::DOUBLE[]) AS ratings
FROM rating_by_movie r SEMI JOIN movies m USING (movie_id)
GROUP BY r.movie_id
"""

LOOKUP_MOVIE_DETAILS_SQL = f"""
SELECT s.*, l.ratings FROM ({MOVIE_RATING_SUMMARY_SQL}) s JOIN ({MOVIES_LIST_RATINGS_SQL}) l USING (movie_id)
WHERE movie_id IN (19, 4111)
"""

LOOKUP_MOVIE_RATINGS_SQL = """
SELECT r.movie_id, m.categories, m.title, r.user_id, r.rating, r.timestamp
FROM rating_by_movie r JOIN movies m USING (movie_id) WHERE r.movie_id = 19
"""

USER_RATINGS_LOOKUP_SQL = """
SELECT user_id, movie_id, rating, timestamp FROM rating_by_movie WHERE user_id = 15000001
"""

CATEGORY_RATING_SUMMARY_SQL = """
WITH e AS (
  SELECT DISTINCT r.movie_id, r.user_id, r.rating, c.category
  FROM rating_by_movie r JOIN movies m USING (movie_id),
       unnest(m.categories) AS c(category)
)
SELECT category, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       avg(rating) AS avg_rating
FROM e GROUP BY category
"""

USER_RATING_SUMMARY_SQL = """
SELECT user_id, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM rating_by_movie GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, floor(rating)::INTEGER AS bucket, count(*) AS n
FROM rating_by_movie WHERE rating IS NOT NULL GROUP BY ALL
"""

TOP_RATED_MOVIES_SQL = """
WITH c AS (
  SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
  FROM rating_by_movie r JOIN movies m USING (movie_id)
  GROUP BY r.movie_id, m.title HAVING count(r.rating) >= 50
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id)::INTEGER AS rank,
         movie_id, title, avg_rating, n_ratings FROM c
) WHERE rank <= 20
"""

MOST_RATED_MOVIES_SQL = """
WITH c AS (
  SELECT r.movie_id, m.title, count(r.rating) AS n_ratings
  FROM rating_by_movie r JOIN movies m USING (movie_id)
  GROUP BY r.movie_id, m.title HAVING count(r.rating) > 0
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id)::INTEGER AS rank,
         movie_id, title, n_ratings FROM c
) WHERE rank <= 20
"""

UNMATCHED_RATINGS_SQL = """
SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title, categories FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM rating_by_movie r WHERE r.movie_id = m.movie_id)
"""
