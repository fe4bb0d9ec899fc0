"""Approximate and model-based jobs against exact brute-force answers."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import biases, parsing, sketches, similarity
from marquee.operators.recommend import dense_ids, prediction_error, recommend
from marquee.plans.modeling import SIMILAR_MOVIES_SQL
from marquee.sources.tables import read_table
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows


def test_distinct_raters_within_error(spark, small_dir):
    decoded = parsing.decode_messages(read_table(spark, small_dir, "rating_messages"))
    est = {r["movie_id"]: r["n_users_est"] for r in sketches.distinct_raters(decoded).collect()}
    exact = {r["movie_id"]: r["n"] for r in decoded.groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15 and sum(errors) / len(errors) <= 0.05


def test_median_positions(spark, small_dir):
    ratings = read_table(spark, small_dir, "rating_by_movie")
    values: dict[int, list] = {}
    for r in ratings.where("rating is not null").collect():
        values.setdefault(r["movie_id"], []).append(r["rating"])
    for r in sketches.median_rating(ratings).collect():
        vals = sorted(values[r["movie_id"]])
        n = len(vals)
        assert r["n_ratings"] == n
        target = math.ceil(n / 2)
        slack = max(1, n / 100)
        ok = [i + 1 for i, v in enumerate(vals) if v == r["median_est"]]
        assert any(abs(p - target) <= slack for p in ok)


def test_heavy_hitters_exact_bounds(spark, small_dir):
    decoded = parsing.decode_messages(read_table(spark, small_dir, "rating_messages"))
    positions = decoded.dropDuplicates(["topic", "partition", "offset"])
    exact = {r["movie_id"]: r["count"] for r in positions.groupBy("movie_id").count().collect()}
    total = sum(exact.values())
    got = {r["movie_id"]: r["n_est"] for r in sketches.heavy_hitters(decoded, 0.01).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[m] >= 0.009 * total and abs(got[m] - exact[m]) <= 0.001 * total for m in got)


def test_similarity_blocks_match_brute_force(spark, small_dir):
    ratings = read_table(spark, small_dir, "rating_by_movie")
    expected, _ = sql_rows(duck(small_dir), SIMILAR_MOVIES_SQL)
    for block_size, rows_per_task in ((7, 10_000_000), (5000, 10_000_000), (9, 40)):  # the last splits users into several chunks
        got = similarity.similar_movies(ratings, block_size=block_size, rows_per_task=rows_per_task)
        assert rows_of(got) == expected


def test_similarity_sends_ratings_only_where_their_user_has_others(spark):
    rows = [(m, u, 1.0) for u in range(50) for m in (u, u + 1)] + [(m, 99, 2.0) for m in range(51)]
    rated = spark.createDataFrame(rows, "movie_id long, user_id long, rating double").withColumn("norm", F.lit(1.0))
    routed = similarity._route(rated, 20, 1)
    assert routed.where("user_id <> 99").count() <= 200
    assert routed.where("blk not in (bi, bj)").count() == 0
    used = routed.withColumn("partition", F.spark_partition_id()).select("task", "partition", "bi", "bj").distinct().collect()
    assert len({r["task"] for r in used}) == len({r["partition"] for r in used}) == len({(r["bi"], r["bj"]) for r in used}) == len(used)


def test_similarity_of_odd_ratings(spark):
    """Copies count as common ratings; movies without ratings above zero, or with too few, have no partners."""
    rows = [(m, u, float(1 + (m * u) % 5)) for m in (1, 2, 3) for u in range(6)]
    rows += [(4, u, 0.0) for u in range(6)] + [(5, u, None) for u in range(6)] + [(6, u, 3.0) for u in range(4)]
    rows += [(7, 100, 2.0)] * 3 + [(8, 100, 4.0)] * 2
    ratings = spark.createDataFrame(rows, "movie_id long, user_id long, rating float")
    for rows_per_task in (1_000_000, 5):
        found = similarity.similar_movies(ratings, block_size=2, rows_per_task=rows_per_task).collect()
        partners = {(r["movie_id"], r["other_movie_id"]): r["n_common"] for r in found}
        assert partners == {(a, b): 6 for a in (1, 2, 3) for b in (1, 2, 3) if a != b} | {(7, 8): 6, (8, 7): 6}
        assert similarity.similar_movies(ratings.where("movie_id = 4"), rows_per_task=rows_per_task).collect() == []


def test_similarity_needs_little_memory_for_many_common_ratings():
    rng = np.random.default_rng(3)
    movies, users = 60, 4000
    user, movie = np.repeat(np.arange(users), movies), np.tile(np.arange(movies), users)
    value = rng.integers(1, 6, len(user)).astype(float)
    tracemalloc.start()
    dots, common = similarity._block_products(user, movie, value, user, movie, value, users, movies, movies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    table = value.reshape(users, movies)
    assert (common == users).all() and np.allclose(dots, table.T @ table)
    assert peak < 250 << 20


def test_biases_reach_the_optimum(spark, small_dir):
    ratings = read_table(spark, small_dir, "rating_by_movie")
    got = biases.baseline_biases(ratings).collect()
    pdf = ratings.where("rating is not null").toPandas()
    mu = pdf["rating"].astype(float).mean()
    users = {u: i for i, u in enumerate(sorted(pdf.user_id.unique()))}
    movies = {m: i + len(users) for i, m in enumerate(sorted(pdf.movie_id.unique()))}
    size = len(users) + len(movies)
    a, y = np.zeros((size, size)), np.zeros(size)
    ui, mi = pdf.user_id.map(users).to_numpy(), pdf.movie_id.map(movies).to_numpy()
    res = pdf["rating"].astype(float).to_numpy() - mu
    for i, j in ((ui, ui), (mi, mi), (ui, mi), (mi, ui)):
        np.add.at(a, (i, j), 1)
    a[np.arange(size), np.arange(size)] += 10
    np.add.at(y, ui, res)
    np.add.at(y, mi, res)
    x = np.linalg.solve(a, y)
    for row in got:
        if row["kind"] == "global":
            assert abs(row["bias"] - mu) < 1e-9 and row["n"] == len(pdf)
        else:
            idx = users[row["id"]] if row["kind"] == "user" else movies[row["id"]]
            assert abs(row["bias"] - x[idx]) < 1e-4


def test_recommendations_skip_rated_movies(spark, small_dir):
    ratings = read_table(spark, small_dir, "rating_by_movie")
    movies = read_table(spark, small_dir, "movies")
    recs = recommend(ratings, movies, k=5, max_iter=5)
    rated = {(r["user_id"], r["movie_id"]) for r in ratings.collect()}
    rows = recs.collect()
    assert rows and not any((r["user_id"], r["movie_id"]) in rated for r in rows)
    per_user: dict[int, list] = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per_user.values())


def test_prediction_error_reports_counts_and_errors(spark, small_dir):
    out = prediction_error(read_table(spark, small_dir, "rating_by_movie"), max_iter=5).first()
    assert out["n_train"] > 0 and out["n_test"] > 0
    assert out["n_scored"] <= out["n_test"]
    assert out["rmse"] is None or out["rmse"] >= 0


def test_distinct_users_per_window_within_error(spark, small_dir):
    from marquee.plans.messages import _DECODE
    from marquee.plans.streams import approx_distinct_users_per_window

    got = {r["timestamp"]: r["n_users_est"] for r in approx_distinct_users_per_window(spark, small_dir).collect()}
    exact_sql = _DECODE + """
        SELECT (epoch_ms(arrival) // 5000 + k) * 5000 AS e, count(DISTINCT user_id) AS n
        FROM d CROSS JOIN range(1, 13) AS w(k) GROUP BY ALL"""
    exact = dict(duck(small_dir).sql(exact_sql).fetchall())
    assert got.keys() == exact.keys()
    errors = [abs(got[e] - exact[e]) / exact[e] for e in exact]
    assert max(errors) <= 0.15 and sum(errors) / len(errors) <= 0.05


def test_ids_beyond_32_bits_are_numbered_densely(spark):
    ids = [5, -3, 1 << 40, (1 << 62) + 1, 5]
    numbers = dense_ids(spark.createDataFrame([(i,) for i in ids], "user_id long"), "user_id", "user").collect()
    assert {r["user_id"] for r in numbers} == set(ids) and sorted(r["user"] for r in numbers) == [0, 1, 2, 3]
