"""Reports and joins on hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime

from marquee.operators import logs, ratings

MESSAGES = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def test_ages_by_decade(spark):
    profiles = spark.createDataFrame(
        [(1, 34), (1, 34), (2, 40), (2, 41), (3, 212), (4, 25), (5, None), (6, 119)],
        "user_id bigint, age bigint")
    stored = spark.createDataFrame(
        [(10, 1, 4.0), (11, 1, None), (10, 2, 1.0), (10, 3, 2.0), (12, 6, 5.0)],
        "movie_id bigint, user_id bigint, rating float")
    got = {r["age_group"]: (r["n_users"], r["n_ratings"], r["avg_rating"])
           for r in ratings.ratings_by_age_group(profiles, stored).collect()}
    # user 2 disagrees with itself, user 3 is out of range, user 5 has no age
    assert got == {30: (1, 1, 4.0), 20: (1, 0, None), 110: (1, 1, 5.0)}


def test_delivery_diff(spark):
    parsed = spark.createDataFrame(
        [("a", 1, 1, "Same (1990)", ["Drama"]), ("a", 2, 2, "Old (1991)", ["Drama"]),
         ("b", 1, 2, "New title (1991)", ["Drama"]), ("a", 3, 3, "Cats (1992)", ["Comedy", "Drama"]),
         ("a", 4, 4, None, None), ("a", 5, 5, "Fresh (2020)", None)],
        "file string, line_no bigint, movie_id bigint, title string, categories array<string>")
    movies = spark.createDataFrame(
        [(1, "Same (1990)", ["Drama"]), (2, "Old (1991)", ["Drama"]), (3, "Cats (1992)", ["Drama"]),
         (4, None, None)],
        "movie_id bigint, title string, categories array<string>")
    got = {r["movie_id"]: (r["status"], r["title_changed"], r["categories_changed"])
           for r in logs.delivery_diff(parsed, movies).collect()}
    assert got == {1: ("same", False, False), 2: ("changed", True, False), 3: ("changed", False, True),
                   4: ("same", False, False), 5: ("new", None, None)}


def test_duplicate_report(spark):
    t = datetime.datetime(2026, 3, 14, 18, 0, 0)
    rows = [("k1", "1::2::3::4", "ratings", 0, 10, t), ("k1", "1::2::3::4", "ratings", 0, 10, t),
            ("k1", "1::2::3::4", "ratings", 0, 11, t), ("k1", "1::2::3::4", "ratings", 0, 12, t),
            (None, "1::2::3::4", "ratings", 0, 13, t), ("k2", None, "ratings", 0, 14, t),
            ("k2", None, "ratings", 0, 15, t), ("k1", "1::2::3::4", "ratings", 1, 10, t)]
    got = {(r["topic"], r["partition"]): (r["n_rows"], r["n_positions"], r["n_copies"], r["n_resent"])
           for r in logs.duplicate_report(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {("ratings", 0): (7, 6, 1, 2), ("ratings", 1): (1, 1, 0, 0)}
