"""Round trips through the file and message sources and sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import parsing
from marquee.plans.exports import rating_messages
from marquee.sources.profiles import read_profile_files
from marquee.sources.tables import read_table
from marquee.sources.text_files import read_text_lines
from tests.helpers import rows_of


def test_text_files_round_trip(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "rating_lines").collect()
    files: dict[str, list] = {}
    for row in lines:
        files.setdefault(row["file"], []).append((row["line_no"], row["line"]))
    for name, numbered in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            for _, text in sorted(numbered):
                fh.write(text.rstrip("\r") + "\n")
    # small splits, so that a file spans several tasks
    back = read_text_lines(spark, scratch, maxPartitionBytes="4096")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["file"], r["line_no"]): r["line"] for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(r["file"], r["line_no"]): r["line"].rstrip("\r") for r in lines}


def test_publish_then_decode_gives_back_the_rows(spark, small_dir):
    stored = read_table(spark, small_dir, "rating_by_movie")
    published = rating_messages(stored)
    as_log = published.select("key", "value", "topic", F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"))
    decoded = parsing.decode_messages(as_log).select("movie_id", "user_id", "rating", "timestamp")
    complete = stored.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    assert rows_of(decoded) == rows_of(complete)
    keys = {r["key"] for r in published.limit(5).collect()}
    assert all(":" in k and "::" not in k for k in keys)


def test_golden_profile_queries(spark, scratch):
    # the three-row example people file
    path = os.path.join(scratch, "people.json")
    with open(path, "w") as fh:
        fh.write('{"name":"Michael"}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n')
    people = read_profile_files(spark, path)
    assert [r["name"] for r in people.select("name").collect()] == ["Michael", "Andy", "Justin"]
    plus = [(r[0], r[1]) for r in people.select("name", (F.col("age") + 1).alias("age")).collect()]
    assert plus == [("Michael", None), ("Andy", 31), ("Justin", 20)]
    assert [(r["age"], r["name"]) for r in people.where(F.col("age") > 21).select("age", "name").collect()] == \
        [(30, "Andy")]
    counts = sorted((r["age"] if r["age"] is not None else -1, r["count"])
                    for r in people.groupBy("age").count().collect())
    assert counts == [(-1, 1), (19, 1), (30, 1)]


def _write_files(spark, lines_df, folder):
    files: dict[str, list] = {}
    for row in lines_df.collect():
        files.setdefault(row["file"], []).append((row["line_no"], row["line"]))
    for name, numbered in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            for _, text in sorted(numbered):
                fh.write(text + "\n")


def test_raw_files_load_like_the_line_table(spark, small_dir, scratch):
    from marquee.plans.loads import load_movie_files, load_rating_files, movie_line_rows, rating_line_rows
    from marquee.schemas import MOVIES, RATING_BY_MOVIE
    from marquee.sources.keyed import KeyedTable

    os.makedirs(f"{scratch}/ratings")
    os.makedirs(f"{scratch}/movies")
    _write_files(spark, read_table(spark, small_dir, "rating_lines"), f"{scratch}/ratings")
    _write_files(spark, read_table(spark, small_dir, "movie_lines"), f"{scratch}/movies")
    from_files = load_rating_files(spark, f"{scratch}/ratings", KeyedTable(spark, f"{scratch}/t1", RATING_BY_MOVIE))
    from_table = KeyedTable(spark, f"{scratch}/t2", RATING_BY_MOVIE)
    from_table.upsert(rating_line_rows(read_table(spark, small_dir, "rating_lines")))
    assert rows_of(from_files.read()) == rows_of(from_table.read())
    movies_files = load_movie_files(spark, f"{scratch}/movies", KeyedTable(spark, f"{scratch}/m1", MOVIES))
    movies_table = KeyedTable(spark, f"{scratch}/m2", MOVIES)
    movies_table.upsert(movie_line_rows(read_table(spark, small_dir, "movie_lines")))
    assert rows_of(movies_files.read()) == rows_of(movies_table.read())


def test_a_delivery_is_parsed_once_and_released(spark, scratch):
    from marquee.plans.loads import RatingLoadError, delivered_ratings

    lines = spark.createDataFrame(
        [("a.dat", 1, "1::2::3.5::10"), ("a.dat", 2, "1::2"), ("a.dat", 3, "1::x::3.5::10")], "file string, line_no long, line string")
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    with delivered_ratings(lines, f"{scratch}/quarantine") as rows:
        assert "InMemoryTableScan" in rows._jdf.queryExecution().toString()
        assert [tuple(r)[:4] for r in rows.collect()] == [(2, 1, 3.5, 10)]
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert {(r["line_no"], r["line"]) for r in rejected.collect()} == {(2, "1::2"), (3, "1::x::3.5::10")}
    with pytest.raises(RatingLoadError, match="line 3"), delivered_ratings(lines, f"{scratch}/strict", strict=True):
        pass
    assert held().size() == before and not os.path.exists(f"{scratch}/strict")
