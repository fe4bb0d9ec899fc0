"""Movies to suggest to newsletter subscribers.

The movies of a category are ranked once. A subscriber's picks lie near the top
of their favourites' lists: of a list, a subscriber needs the first k movies and
one more for each that they have rated there. So the work grows with the picks
and with what subscribers rated, not with subscribers times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small


def subscribers(profiles: DataFrame) -> DataFrame:
    """Users who asked for the newsletter and never declined it, with all their favourites: user_id, category."""
    flag, favourites = F.col("prefs.newsletter"), F.col("prefs.categories")
    asked = (profiles.where("user_id is not null").groupBy("user_id")
             .agg(F.bool_or(flag).alias("yes"), F.bool_and(flag).alias("always"), F.collect_set(favourites).alias("favourites"))
             .where("yes and always"))
    return asked.select("user_id", F.explode(F.array_distinct(F.flatten("favourites"))).alias("category")).where("category is not null")


def ranked_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int) -> DataFrame:
    """Movies with enough ratings, best first, as one list per category: category, best (array of avg_rating, movie_id)."""
    means = (ratings.groupBy("movie_id").agg(F.count("rating").alias("n"), F.avg("rating").alias("avg_rating"))
             .where(F.col("n") >= min_ratings))
    listed = movies.select("movie_id", F.explode(F.array_distinct("categories")).alias("category")).join(means, "movie_id")
    place = F.struct((-F.col("avg_rating")).alias("down"), "movie_id", "avg_rating")
    return listed.groupBy("category").agg(F.array_sort(F.collect_list(place)).alias("best"))


def picks(profiles: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The k best-rated movies in each subscriber's favourite categories that they haven't rated.

    Equal means go by ascending movie_id. Returns user_id, rank (from 1),
    movie_id, title, avg_rating.
    """
    asked = subscribers(profiles).persist()
    best = ranked_movies(ratings, movies, min_ratings).persist()
    rated = ratings.select("user_id", "movie_id").join(asked.select("user_id").distinct(), "user_id", "left_semi")
    listed = best.select("category", F.explode("best.movie_id").alias("movie_id"))
    seen = rated.join(listed, "movie_id").groupBy("user_id", "category").agg(F.count("*").alias("seen"))
    depth = F.coalesce("seen", F.lit(0)).cast("int") + k
    offered = (asked.join(seen, ["user_id", "category"], "left").join(broadcast_if_small(best), "category")
               .select("user_id", F.explode(F.slice("best", F.lit(1), depth)).alias("m"))
               .select("user_id", "m.movie_id", "m.avg_rating").distinct())
    order = Window.partitionBy("user_id").orderBy(F.desc("avg_rating"), "movie_id")
    chosen = (offered.join(rated, ["user_id", "movie_id"], "left_anti")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return chosen.join(movies.select("movie_id", "title"), "movie_id").select("user_id", "rank", "movie_id", "title", "avg_rating")
