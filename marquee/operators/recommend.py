"""Latent-factor recommendations and their held-out error, with Spark ML's ALS.

ALS trains user and item factor blocks in parallel (its blocked solver is
partitioned by user and by item), and its top-k scoring multiplies factor
blocks without materialising all user-movie pairs. Recommendations must
exclude movies a user already rated, so each user asks ALS for
k + (number of movies the user rated) candidates: users are put in tiers by
that number, every tier is scored once with the tier's largest request, and
rated movies are removed before the final top-k. The list is therefore exact
for every user, however many movies the user rated.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_run_folder

# Times below this are epoch seconds, at or above it epoch milliseconds.
MILLISECOND_TIMES_FROM = 100_000_000_000


def epoch_ms(col: str = "timestamp") -> F.Column:
    """A stored time in epoch milliseconds, whichever unit it was written in."""
    t = F.col(col)
    return F.when(F.abs(t) < MILLISECOND_TIMES_FROM, t * 1000).otherwise(t)


def _als(rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
               ratingCol="rating", coldStartStrategy="drop", nonnegative=False, seed=seed,
               checkpointInterval=5)


def dense_ids(rows: DataFrame, column: str, name: str) -> DataFrame:
    """The different values of an id column with numbers from 0 on, which ALS needs as 32-bit integers.

    Ids are numbered within hashed parts; each part starts where the sizes of
    those before it (one row per part) end. The same ids get the same numbers
    whenever the frame is worked out again.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(column).distinct().withColumn("part", F.pmod(F.xxhash64(column), F.lit(parts)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ids.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return ids.withColumn("place", place).join(F.broadcast(starts), "part").select(
        column, (F.col("start") + F.col("place")).cast("int").alias(name))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read back."""
    path = new_run_folder(df.sparkSession, f"recommend-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(ratings: DataFrame, *more: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings that aren't null as (user, item, rating) in numbers for ALS, and the numbers of users and of movies."""
    rated = ratings.where(F.col("rating").isNotNull() & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    users, items = dense_ids(rated, "user_id", "user"), dense_ids(rated, "movie_id", "item")
    # Files of ratings and of numbers look small enough to broadcast, but their rows aren't.
    data = rated.hint("merge").join(items, "movie_id").join(users.hint("merge"), "user_id").select(
        "user", "item", F.col("rating").cast("float").alias("rating"), *more)
    return data, users, items


def recommend(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = 10,
              max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Top-k unrated catalogue movies per user: (user_id, rank, movie_id, title, score)."""
    data, user_ids, items = _numbered(ratings.join(movies.select("movie_id"), "movie_id", "left_semi"))
    # Written once: each tier below would otherwise work out the numbers, and send them through the driver, again.
    data, user_ids, items = _kept(data, "rated"), _kept(user_ids, "users"), _kept(items, "items")
    model = _als(rank, max_iter, reg, seed).fit(data)
    per_user = data.groupBy("user").agg(F.count("*").alias("n_rated"))
    # Tier t holds users who rated fewer than 2**t movies; it asks for k + 2**t.
    tiers = _kept(per_user.withColumn("tier", F.ceil(F.log2(F.col("n_rated") + 1)).cast("int")), "tiers")
    tier_ids = sorted(r["tier"] for r in tiers.select("tier").distinct().collect())
    found = None
    for tier in tier_ids:
        users = tiers.where(F.col("tier") == tier).select("user").hint("merge")
        recs = model.recommendForUserSubset(users, k + 2 ** tier)
        found = recs if found is None else found.unionByName(recs)
    flat = found.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
    unrated = flat.join(data.select("user", "item").hint("merge"), ["user", "item"], "left_anti").join(items.hint("merge"), "item")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("movie_id"))
    top = unrated.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return (top.join(movies.select("movie_id", "title"), "movie_id").join(user_ids.hint("merge"), "user")
            .select("user_id", "rank", "movie_id", "title", F.col("score").cast("double").alias("score")))


def prediction_error(ratings: DataFrame, cutoff_ms: int | None = None, rank: int = 10,
                     max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Train on ratings before the cut-off, score the later ones.

    Returns one row: cutoff_ms, n_train, n_test, n_scored (test ratings whose
    user and movie were seen in training), rmse and mae of the model, and
    rmse of the training mean as a baseline. The default cut-off is the 80th
    percentile of the rating times.
    """
    timed = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull()) \
        .withColumn("t_ms", epoch_ms())
    if cutoff_ms is None:
        cutoff_ms = int(timed.agg(F.percentile_approx("t_ms", 0.8, 10_000)).first()[0])
    data = _numbered(timed, "t_ms")[0].persist()
    train_rows, test_rows = data.where(F.col("t_ms") < cutoff_ms), data.where(F.col("t_ms") >= cutoff_ms)
    model = _als(rank, max_iter, reg, seed).fit(train_rows)
    scored = model.transform(test_rows)
    mean = train_rows.agg(F.avg("rating")).first()[0]
    metrics = scored.agg(
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae")).first()
    baseline = test_rows.agg(F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2))).first()[0]
    spark = ratings.sparkSession
    row = (int(cutoff_ms), train_rows.count(), test_rows.count(), int(metrics["n_scored"]),
           metrics["rmse"], metrics["mae"], baseline)
    data.unpersist()
    return spark.createDataFrame(
        [row], "cutoff_ms bigint, n_train bigint, n_test bigint, n_scored bigint, rmse double, "
               "mae double, baseline_rmse double")


__all__ = ["epoch_ms", "prediction_error", "recommend"]
