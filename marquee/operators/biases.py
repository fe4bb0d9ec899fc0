"""Regularised baseline rating biases by alternating exact minimisation.

Minimises  sum (r - mu - b_u - b_m)^2 + lam * (sum b_u^2 + sum b_m^2)
over user and movie biases, with mu the global mean. Holding the movie
biases fixed, each user bias has the closed form
    b_u = sum_m (r - mu - b_m) / (lam + n_u)
and symmetrically for movies; alternating the two (block coordinate
descent) converges to the unique optimum of this strictly convex problem.

The ratings are partitioned once by (user, salt), the salt being a hash of
the movie, and kept: a user with a large share of all ratings is spread over
``salts`` partitions. A user step joins them to the (per-movie, small) movie
biases and aggregates with map-side partial sums, so at most ``salts``
partial rows per user are shuffled. A movie step joins them to the user
biases, copied once per salt and partitioned the same way as the ratings, so
the ratings are never shuffled again; only partial sums per movie are. Each
round's movie biases are checkpointed to cut the lineage, so a lost executor
costs one round, not the whole fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.session import work_root, working_partitions


def _user_step(res: DataFrame, movie_bias: DataFrame, lam: float, broadcast_movies: bool) -> DataFrame:
    # one row per movie: broadcast when its size allows, so the ratings stay put
    joined = res.join(F.broadcast(movie_bias) if broadcast_movies else movie_bias, "movie_id", "left")
    return joined.groupBy("user_id").agg(
        (F.sum(F.col("res") - F.coalesce(F.col("bm"), F.lit(0.0))) / (F.lit(lam) + F.count("*"))).alias("bu"),
        F.count("*").alias("n"))


def _movie_step(res: DataFrame, user_bias: DataFrame, lam: float, salts: int, parts: int) -> DataFrame:
    salted = (user_bias.select("user_id", "bu", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
              .repartition(parts, "user_id", "salt"))
    joined = res.join(salted, ["user_id", "salt"], "inner")
    return joined.groupBy("movie_id").agg(
        (F.sum(F.col("res") - F.col("bu")) / (F.lit(lam) + F.count("*"))).alias("bm"),
        F.count("*").alias("n"))


def baseline_biases(ratings: DataFrame, lam: float = 10.0, tol: float = 1e-7,
                    max_rounds: int = 500, partitions: int | None = None, salts: int = 8) -> DataFrame:
    """Rows (kind, id, bias, n): the global mean, then every user's and movie's bias."""
    spark = ratings.sparkSession
    work_root(spark)  # checkpoints below go to the shared work folder
    rated = ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    stats = rated.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    mu, total = stats["mu"], stats["n"]
    if not total:
        return spark.createDataFrame([], "kind string, id bigint, bias double, n bigint")
    parts = partitions or working_partitions(spark)
    res = (rated.select("user_id", "movie_id", (F.col("rating") - F.lit(mu)).alias("res"),
                        F.pmod(F.xxhash64("movie_id"), F.lit(salts)).cast("int").alias("salt"))
           .repartition(parts, "user_id", "salt").persist())
    movie_bias = res.select("movie_id").distinct().withColumn("bm", F.lit(0.0)).checkpoint()
    small = broadcast_if_small(movie_bias) is not movie_bias  # the movie set is fixed: check once
    for _ in range(max_rounds):
        user_bias = _user_step(res, movie_bias, lam, small)
        new_bias = _movie_step(res, user_bias, lam, salts, parts).select("movie_id", "bm").checkpoint()
        change = (new_bias.join(movie_bias.withColumnRenamed("bm", "old"), "movie_id")
                  .agg(F.max(F.abs(F.col("bm") - F.col("old")))).first()[0])
        movie_bias = new_bias
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"the biases still change by {change} after {max_rounds} rounds")
    user_bias = _user_step(res, movie_bias, lam, small).checkpoint()
    movie_rows = _movie_step(res, user_bias, lam, salts, parts)
    out = (spark.createDataFrame([("global", 0, float(mu), int(total))], "kind string, id bigint, bias double, n bigint")
           .unionByName(user_bias.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                         F.col("bu").alias("bias"), "n"))
           .unionByName(movie_rows.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                                          F.col("bm").alias("bias"), "n")))
    res.unpersist()
    return out
