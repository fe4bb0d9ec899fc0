"""Account reports and corrections of stored ratings, on rows made up for the tests."""

from __future__ import annotations

import datetime
import random

from marquee.operators import accounts, corrections
from marquee.operators.latest import ORDER, message_order, stored_order
from marquee.schemas import RATING_BY_MOVIE, REJECTED_MESSAGES
from marquee.sources.changes import ChangeTable

T0 = datetime.datetime(2026, 3, 14, 18, 0, 0)
DECODED = "topic string, partition int, offset bigint, arrival timestamp, user_id bigint, movie_id bigint, rating float, timestamp bigint"


def _decoded(spark, rows):
    return spark.createDataFrame(rows, DECODED)


def test_automated_accounts_equal_a_search_of_all_spans(spark):
    rng = random.Random(5)
    rows, arrivals = [], {}
    for user in range(40):
        # from one message every few seconds to one a minute, across minutes of the clock
        at = rng.randrange(60_000)
        for _ in range(12):
            at += rng.randrange(1, 2_000 + 2_500 * user)
            arrivals.setdefault(user, []).append(at)
            rows.append(("ratings", 0, len(rows), T0 + datetime.timedelta(milliseconds=at), user, 1, 3.0, 0))
    rows += rows[:50]  # repeated deliveries
    # exactly 60 seconds is too long a span
    rows += [("ratings", 1, i, T0 + datetime.timedelta(seconds=20 * i), 99, 1, 3.0, 0) for i in range(4)]
    got = {r["user_id"] for r in accounts.automated_accounts(_decoded(spark, rows), 3).collect()}
    expected = {u for u, a in arrivals.items() if any(y - x < 60_000 for x, y in zip(a, a[3:]))}
    assert got == expected and 0 < len(expected) < 40


def test_rating_impact(spark):
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 1.0), (1, 3, None), (2, 1, 4.0), (3, 2, 2.0)],
                                    "movie_id bigint, user_id bigint, rating float")
    got = accounts.rating_impact(ratings, spark.createDataFrame([(1,)], "user_id bigint")).collect()
    assert {tuple(r) for r in got} == {(1, 2, 1, 3.0, 1.0), (2, 1, 1, 4.0, None)}


def test_retention_leaves_out_impossible_times(spark):
    january, march = 1_767_225_600, 1_772_323_200_000  # 2026-01-01 in seconds, 2026-03-01 in milliseconds
    ratings = spark.createDataFrame(
        [(1, january), (1, january + 5), (1, march), (2, january), (3, march), (1, None), (4, -1), (5, 2 ** 63 - 1), (2, -2 ** 63)],
        "user_id bigint, timestamp bigint")
    first = datetime.date(2026, 1, 1)
    assert {tuple(r) for r in accounts.retention_by_month(ratings).collect()} == {
        (first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (datetime.date(2026, 3, 1), 0, 1, 1, 1.0)}


def test_account_records_include_what_cannot_be_loaded(spark):
    lines = spark.createDataFrame([("a", 1, " 7 ::1::5::9"), ("a", 2, "7"), ("a", 3, "7:broken"), ("a", 4, "70::1::5::9"),
                                   ("a", 1, " 7 ::1::5::9")], "file string, line_no bigint, line string")
    messages = spark.createDataFrame([("7", "8::1::5::9", "ratings", 0, 1, T0), ("8", "+7::x", "ratings", 0, 2, T0),
                                      ("7", None, "ratings", 0, 3, T0)],
                                     "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    ratings = spark.createDataFrame([(1, 7, 5.0, 9), (1, 8, 5.0, 9)], RATING_BY_MOVIE.schema)
    profiles = spark.createDataFrame([('{"user_id": 7}',), ('{"user_id": 7}',), ('{"user_id": 7',)], "line string")
    got = accounts.account_records([7, 7, 12], lines, messages, ratings, profiles).collect()
    assert sorted((r["source"], r["record"], r["line_no"], r["offset"], r["movie_id"]) for r in got) == [
        ("profile_lines", '{"user_id": 7}', None, None, None), ("rating_by_movie", None, None, None, 1),
        ("rating_lines", " 7 ::1::5::9", 1, None, None), ("rating_lines", "7", 2, None, None),
        ("rating_lines", "7:broken", 3, None, None), ("rating_messages", "+7::x", None, 2, None)]


def test_a_replay_is_taken_back(spark, scratch):
    table = ChangeTable(spark, f"{scratch}/ratings", RATING_BY_MOVIE)
    table.upsert(spark.createDataFrame([(1, 1, 5.0, 10), (2, 1, None, None), (3, 1, 3.0, 10)], RATING_BY_MOVIE.schema),
                 order=stored_order())
    later = T0 + datetime.timedelta(seconds=1)
    log = _decoded(spark, [("replay", 0, 1, T0, 1, 1, 1.0, 7), ("replay", 0, 2, T0, 1, 2, 1.0, 7),
                           ("replay", 0, 3, T0, 1, 3, 3.0, 10),  # the value that was stored already
                           ("replay", 0, 4, T0, 1, 4, 1.0, 7),
                           ("replay", 0, 5, T0, 1, 5, 1.0, 7), ("ratings", 0, 1, later, 1, 5, 2.0, 8)])  # replaced since
    table.upsert(log.withColumn(ORDER, message_order()))
    unwanted = corrections.from_topic("replay")
    assert {tuple(r) for r in corrections.undone_ratings(table.changes(), unwanted).collect()} == {
        (1, 1, "restored", 1.0, 7, 5.0, 10), (2, 1, "restored", 1.0, 7, None, None), (4, 1, "removed", 1.0, 7, None, None)}
    repaired = table.without(unwanted, f"{scratch}/repaired")
    assert {tuple(r) for r in repaired.read().collect()} == {
        (1, 1, 5.0, 10), (2, 1, None, None), (3, 1, 3.0, 10), (5, 1, 2.0, 8)}
    assert corrections.undone_ratings(repaired.changes(), unwanted).isEmpty()


def test_only_single_colons_are_recovered(spark):
    values = ["1:2:3.5:4", "1::2:3:4", "1:2:x:4", "1:2:3", None, "", " 5 : 6 : 1 : 2 : more"]
    rejected = spark.createDataFrame([("ratings", 0, i, T0, None, v, "field_count") for i, v in enumerate(values)],
                                     REJECTED_MESSAGES.schema)
    recovered, rest = corrections.recover_single_colons(rejected)
    assert {(r["offset"], r["user_id"], r["movie_id"], r["rating"], r["timestamp"]) for r in recovered.collect()} == {
        (0, 1, 2, 3.5, 4), (6, 5, 6, 1.0, 2)}
    assert {(r["offset"], r["value"], r["reason"]) for r in rest.collect()} == {
        (i, values[i], "field_count") for i in (1, 2, 3, 4, 5)}


def test_movies_entered_twice_are_merged_once(spark):
    movies = spark.createDataFrame(
        [(5, "Heat (1995)", ["Crime"]), (3, " HEAT (1995)", None), (9, "heat (1995)\t", ["Action", "Crime"]), (4, "Heat", ["Crime"]),
         (6, None, None), (7, " ", None), (8, "", None)], "movie_id bigint, title string, categories array<string>")
    ratings = spark.createDataFrame(
        [(3, 1, 1.0, None), (5, 1, 2.0, 1_700_000_000), (9, 1, 3.0, 1_700_000_000_000),  # the same time in two units
         (9, 2, 4.0, -2 ** 63), (4, 1, 5.0, 1), (6, 1, 5.0, 1)], RATING_BY_MOVIE.schema)
    merged = corrections.same_movies(movies)
    assert [tuple(r) for r in merged.collect()] == [(3, [5, 9], " HEAT (1995)", ["Action", "Crime"])]
    assert {tuple(r) for r in corrections.moved_ratings(ratings, merged).collect()} == {
        (3, 1, 2.0, 1_700_000_000), (3, 2, 4.0, -2 ** 63), (4, 1, 5.0, 1), (6, 1, 5.0, 1)}
    catalogue = corrections.merged_movies(movies, merged)
    assert sorted(r["movie_id"] for r in catalogue.collect()) == [3, 4, 6, 7, 8]
    assert corrections.same_movies(catalogue).isEmpty()
