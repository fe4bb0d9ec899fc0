"""Item-item cosine similarity with an exact per-movie top-k.

The similarity of movies A and B is the dot product of their rating vectors
over users divided by the product of the norms of their whole vectors. The
dot products form the sparse matrix product RᵀR, computed here by blocks:

1. Movies with too few ratings to share enough users with any other are left
   out. The rest are hashed into K blocks of about ``block_size`` movies.
2. Every rating is sent to the block pairs (I, J), I <= J, of its block and each
   block that its user rated in, so one task sees all users of two blocks.
3. Inside the task (``applyInPandas``) NumPy accumulates dot products and
   co-rating counts for the block pair with ``bincount``, chunked over users,
   and keeps each movie's top-k partners from the other block.
4. A final ``row_number() <= k`` per movie merges these lists.

When a block pair holds too many ratings for one task, users are split into
chunks as well. Then tasks return all movie pairs they see, and their sums are
added up in Spark before the threshold and the top-k.

No rows are ever emitted per co-rating pair, so a user who rated thousands
of movies adds NumPy work inside one task, not rows to a shuffle. A rating is
replicated up to K times; ``block_size`` trades that replication against the
memory of one block pair (block_size² accumulators).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of (rating, rating) products materialised at once in a task; each takes about 70 bytes.
CHUNK_PRODUCTS = 2_000_000


def _group_bounds(codes: np.ndarray, n_users: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(codes, minlength=n_users)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    return starts, counts


def _block_products(a_user, a_movie, a_val, b_user, b_movie, b_val, n_users, n_a, n_b):
    """Dot products and co-rating counts between the movies of two blocks."""
    oa, ob = np.argsort(a_user, kind="stable"), np.argsort(b_user, kind="stable")
    a_user, a_movie, a_val = a_user[oa], a_movie[oa], a_val[oa]
    b_user, b_movie, b_val = b_user[ob], b_movie[ob], b_val[ob]
    sa, ca = _group_bounds(a_user, n_users)
    sb, cb = _group_bounds(b_user, n_users)
    users = np.nonzero((ca > 0) & (cb > 0))[0]
    dots = np.zeros(n_a * n_b)
    common = np.zeros(n_a * n_b, dtype=np.int64)
    per_user = ca[users] * cb[users]
    start = 0
    while start < len(users):
        total, end = 0, start
        while end < len(users) and (total == 0 or total + per_user[end] <= CHUNK_PRODUCTS):
            total += per_user[end]
            end += 1
        chunk = users[start:end]
        sizes = per_user[start:end]
        owner = np.repeat(np.arange(len(chunk)), sizes)
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = cb[chunk][owner]
        ia = sa[chunk][owner] + within // width
        ib = sb[chunk][owner] + within % width
        cell = a_movie[ia] * n_b + b_movie[ib]
        dots += np.bincount(cell, weights=a_val[ia] * b_val[ib], minlength=n_a * n_b)
        common += np.bincount(cell, minlength=n_a * n_b)
        start = end
    return dots.reshape(n_a, n_b), common.reshape(n_a, n_b)


PARTIAL_SCHEMA = "movie_id bigint, other_movie_id bigint, dot double, norms double, n_common bigint"
SIMILAR_SCHEMA = "movie_id bigint, other_movie_id bigint, similarity double, n_common bigint"


def _block_pair(pdf: pd.DataFrame):
    """The movies of both blocks, and for each two of them: dot product, product of their norms and co-rating count."""
    users, user_codes = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
    movies, vals, norms = pdf["movie_id"].to_numpy(), pdf["rating"].to_numpy(dtype=np.float64), pdf["norm"].to_numpy()
    a, b = ((pdf["blk"] == pdf[side].iloc[0]).to_numpy() for side in ("bi", "bj"))
    ids_a, first_a, ma = np.unique(movies[a], return_index=True, return_inverse=True)
    ids_b, first_b, mb = np.unique(movies[b], return_index=True, return_inverse=True)
    dots, common = _block_products(user_codes[a], ma, vals[a], user_codes[b], mb, vals[b], len(users), len(ids_a), len(ids_b))
    return ids_a, ids_b, dots, np.outer(norms[a][first_a], norms[b][first_b]), common


def _block_pair_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial dot products and co-rating counts of one block pair over one user chunk, each pair of movies once."""
    ids_a, ids_b, dots, norms, common = _block_pair(pdf)
    mask = common > 0
    if pdf["bi"].iloc[0] == pdf["bj"].iloc[0]:
        mask = np.triu(mask, 1)
    rows, cols = np.nonzero(mask)
    return pd.DataFrame({"movie_id": ids_a[rows], "other_movie_id": ids_b[cols], "dot": dots[rows, cols],
                         "norms": norms[rows, cols], "n_common": common[rows, cols]})


def _block_pair_best(pdf: pd.DataFrame, k: int, min_common: int) -> pd.DataFrame:
    """Each movie's k most similar movies in the other block, and any that are as similar as the last of them."""
    ids_a, ids_b, dots, norms, common = _block_pair(pdf)
    enough = common >= max(1, min_common)
    same = pdf["bi"].iloc[0] == pdf["bj"].iloc[0]
    if same:
        np.fill_diagonal(enough, False)
    similarity = np.where(enough, dots / norms, -np.inf)
    found = []
    for ids, others, values, allowed, counts in ((ids_a, ids_b, similarity, enough, common),
                                                 (ids_b, ids_a, similarity.T, enough.T, common.T))[:1 if same else 2]:
        if len(others) > k:
            last = np.partition(values, -k, axis=1)[:, -k]
            allowed = allowed & ~(values < last[:, None])
        rows, cols = np.nonzero(allowed)
        found.append(pd.DataFrame({"movie_id": ids[rows], "other_movie_id": others[cols],
                                   "similarity": values[rows, cols], "n_common": counts[rows, cols]}))
    return pd.concat(found)


def _route(rated: DataFrame, blocks: int, user_chunks: int) -> DataFrame:
    """Send every rating to the pairs of its block with the blocks of its user's ratings (and to its user chunk).

    Each pair and chunk gets a partition of its own, numbered by the column ``task``.
    """
    placed = rated.withColumn("blk", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    met = placed.withColumn("met", F.collect_set("blk").over(Window.partitionBy("user_id")))
    routed = met.select("movie_id", "user_id", "rating", "norm", "blk", F.explode("met").alias("other")).select(
        "movie_id", "user_id", "rating", "norm", "blk", F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj"))
    pair = F.expr("bj * (bj + 1) div 2 + bi")  # block pairs numbered from 0
    chunk = F.pmod(F.xxhash64("user_id"), F.lit(user_chunks))
    return (routed.withColumn("task", (pair * user_chunks + chunk).cast("int"))
            .repartitionById(blocks * (blocks + 1) // 2 * user_chunks, F.col("task")))


def similar_movies(ratings: DataFrame, k: int = 10, min_common: int = 5, block_size: int = 2000,
                   rows_per_task: int = 1_000_000) -> DataFrame:
    """For each movie, its k most similar movies: (movie_id, rank, other_movie_id, similarity, n_common).

    Movies are split into blocks and users into chunks of about
    ``rows_per_task`` ratings, and each (block pair, chunk) is a task. With one
    chunk a task knows all common users of its pairs and returns only each
    movie's best partners; otherwise the chunks' sums are added up first.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select(
        "movie_id", "user_id", F.col("rating").cast("double").alias("rating"))
    norms = rated.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"), F.count("*").alias("n"))
    # What two movies have in common is no more than the ratings of one, times the copies of a rating if there are any.
    copies = rated.groupBy("movie_id", "user_id").count().agg(F.max("count")).first()[0] or 0
    norms = norms.where((F.col("n") * copies >= min_common) & (F.col("norm") > 0))
    sizes = norms.agg(F.count("*").alias("movies"), F.sum("n").alias("ratings")).first()
    if not sizes["movies"]:
        return ratings.sparkSession.createDataFrame(
            [], "movie_id bigint, rank int, other_movie_id bigint, similarity double, n_common bigint")
    blocks = max(1, math.ceil(sizes["movies"] / block_size))
    per_pair = 2 * sizes["ratings"] / blocks if blocks > 1 else sizes["ratings"]
    user_chunks = max(1, math.ceil(per_pair / rows_per_task))
    # Tasks that copy ratings to up to all blocks write about as many rows as others read.
    by_user = rated.join(norms.select("movie_id", "norm"), "movie_id").repartition(
        math.ceil(sizes["ratings"] * blocks / rows_per_task), "user_id")
    tasks = _route(by_user, blocks, user_chunks).groupBy("task")
    if user_chunks == 1:
        partial = tasks.applyInPandas(lambda pdf: _block_pair_best(pdf, k, min_common), SIMILAR_SCHEMA)
    else:
        sums = (tasks.applyInPandas(_block_pair_partials, PARTIAL_SCHEMA).groupBy("movie_id", "other_movie_id", "norms")
                .agg(F.sum("dot").alias("dot"), F.sum("n_common").alias("n_common"))
                .where(F.col("n_common") >= min_common))
        ways = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("other_movie_id"))
                for a, b in (("movie_id", "other_movie_id"), ("other_movie_id", "movie_id"))]
        partial = sums.select(F.explode(F.array(*ways)).alias("pair"), (F.col("dot") / F.col("norms")).alias("similarity"),
                              "n_common").select("pair.*", "similarity", "n_common")
    order = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), F.col("other_movie_id"))
    return (partial.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("movie_id", "rank", "other_movie_id", "similarity", "n_common"))
