"""Model-based jobs: similar movies, baseline biases, recommendations, held-out error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import biases, recommend, similarity
from marquee.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 5,
                   block_size: int = 2000) -> DataFrame:
    """Each movie's k most similar movies by cosine similarity of rating vectors."""
    return similarity.similar_movies(read_table(spark, data_dir, "rating_by_movie"), k, min_common, block_size)


def rating_baseline_biases(spark: SparkSession, data_dir: str, lam: float = 10.0) -> DataFrame:
    """Global mean and regularised user and movie biases."""
    return biases.baseline_biases(read_table(spark, data_dir, "rating_by_movie"), lam)


def recommend_movies_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k unrated catalogue movies for every user, from an ALS model."""
    return recommend.recommend(read_table(spark, data_dir, "rating_by_movie"),
                               read_table(spark, data_dir, "movies"), k)


def rating_prediction_error(spark: SparkSession, data_dir: str, cutoff_ms: int | None = None) -> DataFrame:
    """Held-out error of an ALS model trained on ratings before the cut-off."""
    return recommend.prediction_error(read_table(spark, data_dir, "rating_by_movie"), cutoff_ms)


# Expected-result SQL (DuckDB dialect): the brute-force similarity by self-join on
# users, used only to check the blocked computation.
SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT movie_id, user_id, rating::DOUBLE AS rating FROM rating_by_movie WHERE rating IS NOT NULL),
n AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS other_movie_id, sum(a.rating * b.rating) AS dot, count(*) AS n_common
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.movie_id, other_movie_id, dot / (na.norm * nb.norm) AS similarity, n_common
      FROM p JOIN n na ON na.movie_id = p.movie_id JOIN n nb ON nb.movie_id = p.other_movie_id
      WHERE na.norm > 0 AND nb.norm > 0)
SELECT movie_id, rank, other_movie_id, similarity, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER AS rank
  FROM s)
WHERE rank <= 10
"""
