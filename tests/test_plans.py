"""Physical plans: pushdown, pruning, partial aggregation, broadcast, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.plans import catalogue, deliveries, loads, messages, ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns_and_aggregates_before_the_join(spark, small_dir):
    plan = _plan(ratings.movie_rating_summary(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:float>" in plan
    assert "partial_avg" in plan and "partial_max" in plan


def test_key_filters_reach_the_scan(spark, small_dir):
    plan = _plan(ratings.lookup_movie_ratings(spark, small_dir, movie_id=19))
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,19)]" in plan
    plan = _plan(catalogue.movies_id_above(spark, small_dir, 9000))
    assert "GreaterThan(movie_id,9000)" in plan
    plan = _plan(ratings.user_ratings_lookup(spark, small_dir))
    assert "EqualTo(user_id,15000001)" in plan


def test_small_dimension_is_broadcast(spark, small_dir):
    movies = spark.read.parquet(f"{small_dir}/movies.parquet")
    facts = spark.read.parquet(f"{small_dir}/rating_by_movie.parquet")
    assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(movies), "movie_id"))
    # beyond the bound no hint is added and Spark's own size check decides
    assert broadcast_if_small(movies, max_bytes=10) is movies


def test_top_k_is_a_distributed_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(catalogue.page_movies(spark, small_dir, after=10))


@pytest.mark.parametrize("job", [
    ratings.movie_rating_summary, ratings.category_rating_summary, ratings.movies_list_ratings,
    catalogue.facet_title_terms, catalogue.category_pair_counts, deliveries.parse_rating_lines,
    messages.decode_messages, messages.message_duplicate_report, messages.approx_heavy_hitter_movies,
])
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_keep_last_trims_before_the_shuffle(spark, small_dir):
    from marquee.operators.latest import ORDER, keep_last, line_order
    parsed = deliveries.parse_rating_lines(spark, small_dir).withColumn(ORDER, line_order())
    plan = _plan(keep_last(parsed, ["movie_id", "user_id"]))
    assert "WindowGroupLimit" in plan


def test_loaded_table_has_one_row_per_key(spark, small_dir):
    df = loads.bulk_load_ratings(spark, small_dir)
    assert df.count() == df.select("movie_id", "user_id").distinct().count() > 0
    assert df.where(F.col("movie_id").isNull() | F.col("user_id").isNull()).count() == 0


@pytest.mark.parametrize("job", [
    ratings.movie_rating_summary, ratings.movies_list_ratings, ratings.category_rating_summary,
    ratings.top_rated_movies, ratings.unrated_movies, catalogue.category_pair_counts,
    messages.approx_heavy_hitter_movies, messages.message_duplicate_report, deliveries.catalogue_delivery_diff,
])
def test_no_cross_products(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_heavy_hitters_read_the_log_once(spark, small_dir):
    df = messages.approx_heavy_hitter_movies(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_rating_lists_sort_in_pieces_before_assembling(spark, small_dir):
    from marquee.operators.ratings import rating_lists
    stored = spark.read.parquet(f"{small_dir}/rating_by_movie.parquet")
    movies = spark.read.parquet(f"{small_dir}/movies.parquet")
    plan = _plan(rating_lists(stored, movies))
    # one aggregation per (movie, user range), then one per movie
    assert plan.count("collect_list") >= 2


def test_a_users_ratings_lie_together(spark, small_dir):
    table = ratings.ratings_by_user(spark, small_dir)
    files = table.select("user_id", F.input_file_name().alias("file")).groupBy("user_id").agg(
        F.countDistinct("file").alias("files"), F.count("*").alias("n"))
    assert files.where("files > 2").count() == 0
    user = files.orderBy(F.desc("n"), "user_id").first()
    assert ratings.user_ratings_lookup(spark, small_dir, user["user_id"], table).count() == user["n"] > 0
