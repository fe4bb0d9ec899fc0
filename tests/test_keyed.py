"""Keyed-table upserts and the small hand-made catalogue (made up for the tests)."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as ops
from marquee.operators import search
from marquee.operators.latest import ORDER, STAGE_MESSAGES, line_order, write_order
from marquee.plans.loads import full_rating_store_refresh, movie_line_rows, rating_line_rows, rating_store_audit
from marquee.schemas import MOVIES, RATING_BY_MOVIE
from marquee.sources.keyed import KeyedTable, bucket_count

LINES = "file string, line_no bigint, line string"

MOVIE_LINES = [
    "1::Harbour Lights (1994)::Drama|Comedy|Drama",
    "2::\"North\" Road: Part Two, The (2001)::Drama",
    "3::Été (1987)::Action",
    "4::No Categories (1990)::",
]
RATING_LINES = ["10::1::4.0::1000", "11::1::5.0::2000", "11::1::2.0::1500", "10::2::3.5::3000",
                "12::99::1.0::4000"]


def _lines(spark, lines, file="f.dat"):
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)], LINES)


def _table(spark, scratch, spec=RATING_BY_MOVIE, buckets=4):
    return KeyedTable(spark, f"{scratch}/{spec.name}", spec, buckets)


def test_a_task_never_writes_two_buckets(spark, scratch):
    """Many buckets would otherwise share the few shuffle partitions, and a task would sort several of them."""
    table = _table(spark, scratch, buckets=40)
    rows = spark.range(2000).select(F.col("id").alias("movie_id"), F.lit(1).alias("user_id"), F.lit(2.0).alias("rating"),
                                    F.lit(3).alias("timestamp"), write_order(STAGE_MESSAGES).alias(ORDER))
    for _ in range(2):
        table.upsert(rows)
        files = table.read().inputFiles()
        assert len(files) == len({re.search(r"part-(\d+)", f)[1] for f in files}) == 40
    assert table.read().count() == 2000


def test_buckets_follow_the_rows():
    assert [bucket_count(n) for n in (0, 16_000_000, 200_000_001)] == [16, 16, 201]


def test_small_catalogue_end_to_end(spark, scratch):
    movies = _table(spark, scratch, MOVIES)
    movies.upsert(movie_line_rows(_lines(spark, MOVIE_LINES)))
    ratings = _table(spark, scratch)
    ratings.upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    m, r = movies.read(), ratings.read()
    assert sorted(x["movie_id"] for x in m.collect()) == [1, 2, 3]
    assert {x["movie_id"]: x["categories"] for x in m.collect()}[1] == ["Comedy", "Drama"]
    got = {(x["user_id"], x["movie_id"]): x["rating"] for x in r.collect()}
    assert got == {(10, 1): 4.0, (11, 1): 2.0, (10, 2): 3.5, (12, 99): 1.0}
    assert ops.enrich(r, m).count() == 3
    assert sorted(x["movie_id"] for x in ops.rating_stats(r).collect()) == [1, 2, 99]
    summary = {x["movie_id"]: (x["avg_rating"], x["max_rating"]) for x in ops.movie_summary(r, m).collect()}
    assert summary == {1: (3.0, 4.0), 2: (3.5, 3.5)}
    lists = {x["movie_id"]: x["ratings"] for x in ops.rating_lists(r, m).collect()}
    assert lists == {1: [4.0, 2.0], 2: [3.5]}
    assert sorted(x["movie_id"] for x in search.search_category(m, "Drama").collect()) == [1, 2]
    facets = {x["category"]: x["movie_count"] for x in search.facet_categories(m).collect()}
    assert facets == {"Drama": 2, "Action": 1, "Comedy": 1}


def test_upsert_twice_changes_nothing(spark, scratch):
    table = _table(spark, scratch)
    rows = rating_line_rows(_lines(spark, RATING_LINES))
    table.upsert(rows)
    first = sorted(map(tuple, table.read().collect()))
    table.upsert(rows)
    assert sorted(map(tuple, table.read().collect())) == first


def test_batches_in_any_cut_give_the_same_table(spark, scratch):
    rng = random.Random(3)
    lines = [f"{rng.randint(1, 5)}::{rng.randint(1, 5)}::{rng.randint(0, 10) / 2}::{i}" for i in range(60)]
    whole = _table(spark, scratch + "/whole")
    whole.upsert(rating_line_rows(_lines(spark, lines)))
    expected = sorted(map(tuple, whole.read().collect()))
    all_rows = rating_line_rows(_lines(spark, lines)).collect()
    rng.shuffle(all_rows)
    parts = _table(spark, scratch + "/parts")
    schema = rating_line_rows(_lines(spark, lines[:1])).schema
    for start in range(0, len(all_rows), 17):
        parts.upsert(spark.createDataFrame(all_rows[start:start + 17], schema))
    assert sorted(map(tuple, parts.read().collect())) == expected


def test_later_stage_replaces_and_same_stage_compares(spark, scratch):
    table = _table(spark, scratch)
    base = spark.createDataFrame([(1, 1, 1.0, 10)], "movie_id bigint, user_id bigint, rating float, timestamp bigint")
    table.upsert(base.withColumn(ORDER, write_order(STAGE_MESSAGES, t=F.lit(100))))
    # an older message of the same stream must not replace a newer one
    table.upsert(base.withColumn("rating", F.lit(2.0).cast("float"))
                 .withColumn(ORDER, write_order(STAGE_MESSAGES, t=F.lit(50))))
    assert table.read().first()["rating"] == 1.0
    # a file load written later replaces it whatever the times
    table.upsert(base.withColumn("rating", F.lit(3.0).cast("float")).withColumn("file", F.lit("a"))
                 .withColumn("line_no", F.lit(1)).withColumn(ORDER, line_order()).drop("file", "line_no"))
    assert table.read().first()["rating"] == 3.0


def test_null_key_is_an_error(spark, scratch):
    table = _table(spark, scratch)
    bad = spark.createDataFrame([(None, 1, 1.0, 10)], "movie_id bigint, user_id bigint, rating float, timestamp bigint")
    with pytest.raises(Exception):
        table.upsert(bad.withColumn(ORDER, write_order(1)))


def test_full_key_lookup_prunes_to_one_bucket(spark, scratch):
    table = _table(spark, scratch, buckets=8)
    table.upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    df = table.lookup(movie_id=1, user_id=11)
    assert [x["rating"] for x in df.collect()] == [2.0]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_bucket" in plan and "PushedFilters" in plan


def test_table_refuses_another_layout(spark, scratch):
    table = _table(spark, scratch, buckets=4)
    table.upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    other = KeyedTable(spark, table.path, RATING_BY_MOVIE, 8)
    with pytest.raises(ValueError):
        other.upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    # the same layout reopened is fine
    KeyedTable(spark, table.path, RATING_BY_MOVIE, 4).upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    assert table.read().count() == 4


def test_each_bucket_keeps_one_file_after_upserts(spark, scratch):
    import glob
    import os

    table = _table(spark, scratch, buckets=4)
    table.upsert(rating_line_rows(_lines(spark, RATING_LINES)))
    table.upsert(rating_line_rows(_lines(spark, ["10::1::1.5::5000", "13::7::2.0::6000"], file="g.dat")))
    folders = glob.glob(os.path.join(table.path, "_bucket=*"))
    assert folders
    for folder in folders:
        assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1


def test_columns_that_an_upsert_lacks_keep_their_value(spark, scratch):
    table = _table(spark, scratch)
    table.upsert(rating_line_rows(_lines(spark, ["10::1::4.0::1000", "11::1::5.0::2000"])))
    change = spark.createDataFrame([(1, 10, None), (7, 13, 2.0)], "movie_id long, user_id long, rating float")
    for _ in range(2):  # writing the same rows again changes nothing
        table.upsert(change, order=write_order(STAGE_MESSAGES))
        assert sorted(tuple(r) for r in table.read().collect()) == [
            (1, 10, None, 1000), (1, 11, 5.0, 2000), (7, 13, 2.0, None)]


def test_audit_finds_nothing_in_a_refreshed_store(spark, small_dir):
    assert rating_store_audit(spark, small_dir).count() > 0
    assert rating_store_audit(spark, small_dir, full_rating_store_refresh(spark, small_dir)).count() == 0
