"""Derived tables as one set, erasure, newsletter picks, sessions and the ingest command, on rows made up here."""

from __future__ import annotations

import random
import threading
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marquee import ingest as command
from marquee.operators.newsletter import picks
from marquee.plans import derived
from marquee.schemas import MESSAGES, MOVIES, PROFILE, RATING_BY_MOVIE, SESSION_SLOTS
from marquee.sources.changes import ChangeTable
from marquee.sources.table_sets import TableSet
from marquee.sources.tables import read_table
from marquee.plans.streams import split_log
from marquee.sources.messages import stream_messages
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import AVAILABLE_NOW, run_to_end
from marquee.streaming.sessions import sessions_from_slots, start_sessions
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def movies(spark):
    names = ["Drama", "drama", "Comedy", None]
    rng = random.Random(1)
    rows = [(i, f"Movie {i}", sorted({c for c in rng.choices(names, k=3) if c}) or None) for i in range(40)]
    return spark.createDataFrame(rows, MOVIES.schema)


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(2)
    keys = {(rng.randrange(45), int(rng.random() ** 2 * 60)) for _ in range(900)}  # a few users rate much
    rows = [(m, u, rng.choice([None, 3.0, 3.5, 4.0]), 1) for m, u in sorted(keys)]
    return spark.createDataFrame(rows + [(39, 777, 5.0, 1)], RATING_BY_MOVIE.schema)


def all_tables(tables: TableSet) -> dict:
    return {name: rows_of(tables.read(name)) for name in (derived.STORED, *derived.DERIVED)}


def test_erased_users_are_in_no_table(spark, scratch, ratings, movies):
    tables, without = TableSet(spark, f"{scratch}/a"), TableSet(spark, f"{scratch}/b")
    derived.rebuild(tables, ratings, movies)
    derived.rebuild(without, ratings.where("user_id not in (0, 777)"), movies)
    for _ in range(2):  # erasing twice changes nothing
        derived.erase_users(tables, movies, [777, 0, 0, 123456])
        assert all_tables(tables) == all_tables(without)


def test_a_failed_rebuild_leaves_the_last_set(spark, scratch, ratings, movies):
    tables = TableSet(spark, scratch + "/set")
    with pytest.raises(ValueError):
        tables.read(derived.STORED)
    derived.rebuild(tables, ratings, movies)
    before = all_tables(tables)
    broken = movies.withColumn("title", F.when(F.col("movie_id") == 7, F.raise_error(F.lit("made up"))).otherwise(F.col("title")))
    with pytest.raises(Exception):
        derived.rebuild(tables, ratings.limit(5), broken)
    assert all_tables(TableSet(spark, tables.root)) == before


@pytest.mark.parametrize("k, min_ratings", [(1, 1), (4, 5), (100, 12)])
def test_picks_equal_brute_force(spark, ratings, movies, k, min_ratings):
    rng = random.Random(4)
    rows = [(None, None, "n", rng.choice([None, (rng.choices(["Drama", "drama", "Comedy", " Drama", None], k=2), rng.choice([True, True, False, None]))]),
             rng.choice([None, *range(50)])) for _ in range(120)]
    profiles = spark.createDataFrame(rows, PROFILE)
    flags, favourites = defaultdict(set), defaultdict(set)
    for _, _, _, prefs, user in rows:
        if user is not None and prefs:
            flags[user].add(prefs[1])
            favourites[user] |= set(prefs[0]) - {None}
    given, rated = defaultdict(list), set()
    for r in ratings.collect():
        rated.add((r["user_id"], r["movie_id"]))
        given[r["movie_id"]] += [] if r["rating"] is None else [r["rating"]]
    expected = []
    for user, seen in flags.items():
        if True in seen and False not in seen:
            found = sorted((-sum(given[m["movie_id"]]) / len(given[m["movie_id"]]), m["movie_id"], m["title"]) for m in movies.collect()
                           if favourites[user] & set(m["categories"] or []) and len(given[m["movie_id"]]) >= min_ratings
                           and (user, m["movie_id"]) not in rated)
            expected += [(user, rank, m, title, round(-mean, 6)) for rank, (mean, m, title) in enumerate(found[:k], 1)]
    assert expected and rows_of(picks(profiles, ratings, movies, k, min_ratings)) == sorted(expected, key=repr)


@pytest.mark.parametrize("parts", [1, 4])
def test_sessions_merge_across_batches(spark, scratch, parts):
    """Messages of one user are scattered over batches; a late one closes the gap between two sessions."""
    rng, day = random.Random(6), datetime(2026, 3, 14, 18)
    times = {7: [0, 600, 1200, 1801, 5000, 5600], 8: [rng.randrange(40_000) for _ in range(120)], 9: [599, 600, 1200]}
    events = [(u, t, rng.randrange(4)) for u, own in times.items() for t in own]
    rows = [("k", f"{u}::{m}::4.0::1", "ratings", 0, i, day + timedelta(seconds=t)) for i, (u, t, m) in enumerate(events)]
    spark.createDataFrame(rows + rows[:9], MESSAGES).write.parquet(f"{scratch}/rating_messages.parquet")
    source = split_log(spark, scratch, f"{scratch}/log", parts)
    slots = ChangeTable(spark, f"{scratch}/slots", SESSION_SLOTS)
    run_to_end(start_sessions(stream_messages(spark, source), slots, SeenPositions(spark, f"{scratch}/seen"), f"{scratch}/cp",
                              trigger=AVAILABLE_NOW))
    expected = []
    for user in times:
        last = None
        for t, m in sorted((t, m) for u, t, m in events if u == user):
            if last is None or t - last > 600:
                expected.append([user, t, t, 0, set()])
            expected[-1][2], last = t, t
            expected[-1][3] += 1
            expected[-1][4].add(m)
    got = {(r["user_id"], (r["session_start"] - day).total_seconds(), (r["session_end"] - day).total_seconds(), r["n_ratings"], r["n_movies"])
           for r in sessions_from_slots(slots.read(), 600).collect()}
    assert got == {(u, a, b, n, len(m)) for u, a, b, n, m in expected}


def test_no_task_writes_a_whole_part_of_the_log(spark, scratch):
    rows = [("k", f"{i}::1::4.0::1", "ratings", 0, i, datetime(2026, 3, 14)) for i in range(400)]
    spark.createDataFrame(rows, MESSAGES).repartition(4).write.parquet(f"{scratch}/rating_messages.parquet")
    source = split_log(spark, scratch, f"{scratch}/log", 2)
    files = spark.read.schema(MESSAGES).parquet(source.path).groupBy(F.input_file_name()).count().collect()
    assert len(files) == 8 and source.max_per_trigger == 4 and sum(r["count"] for r in files) == 400


def test_ingest_command_stops_and_goes_on(spark, small_dir, scratch):
    split_log(spark, small_dir, f"{scratch}/log", 3)
    args = command.arguments([f"{scratch}/log", f"{scratch}/cp", "true", "--topics", " ratings, ratings-replay,ratings"])
    assert args.topics == ("ratings", "ratings-replay")
    stop = threading.Event()
    stop.set()  # stop after the micro-batch in hand
    query, table = command.start(spark, args)
    command.run_until(stop, query)
    query, table = command.start(spark, args)
    query.processAllAvailable()
    command.run_until(stop, query)
    from marquee.plans.streams import stream_ingest_restartable
    assert rows_of(table.read()) == rows_of(stream_ingest_restartable(spark, small_dir))
    assert table.read().count() <= read_table(spark, small_dir, "rating_messages").count()


@pytest.mark.parametrize("argv", [[], ["broker:9092"], ["broker:9092", "/cp"], ["broker:9092", "/cp", "maybe"]])
def test_ingest_command_explains_missing_arguments(argv, capsys):
    with pytest.raises(SystemExit):
        command.main(argv)
    assert "usage: marquee.ingest" in capsys.readouterr().err
