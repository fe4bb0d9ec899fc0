"""Approximate per-group statistics with bounded memory per group.

* Distinct raters: HyperLogLog++ (``approx_count_distinct``), mergeable
  partial sketches, so a blockbuster movie costs one sketch per map task.
* Median: Greenwald-Khanna summaries (``percentile_approx``), again merged
  from partial summaries; the answer is always one of the group's values.
* Heavy hitters: per-movie counts reduced map-side, then the share of the
  total is checked with a scalar subquery over the already reduced counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.logs import distinct_positions


def distinct_raters(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct users per movie."""
    return decoded.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_est"))


def median_rating(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the non-null ratings of each movie, with the exact count.

    The rank error is at most n / ``accuracy`` for a movie with n ratings.
    """
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_est"),
                 F.count("*").alias("n_ratings")))


def heavy_hitters(decoded: DataFrame, phi: float = 0.01) -> DataFrame:
    """Movies holding at least ``phi`` of all distinct decoded positions.

    Counts are exact; the total comes from the reduced per-movie counts, so the
    log is read once.
    """
    counts = distinct_positions(decoded.select("topic", "partition", "offset", "movie_id")) \
        .groupBy("movie_id").agg(F.count("*").alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= F.lit(phi) * total).select("movie_id", "n_est")
