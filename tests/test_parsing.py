"""Line and message parsing rules, on hand-made rows (made up for the tests)."""

from __future__ import annotations

from marquee.operators import parsing
from marquee.sources.profiles import parse_profile_lines

LINES_SCHEMA = "file string, line_no bigint, line string"


def _lines(spark, lines):
    return spark.createDataFrame([("f.dat", i + 1, s) for i, s in enumerate(lines)], LINES_SCHEMA)


def test_rating_line_rules(spark):
    cases = {
        "": "field_count",
        "1::2::3.0": "field_count",
        "1::2::3.0::4::x": "field_count",
        "1::2::3.0::4::": None,
        "1 :: 2 :: 3.0 :: 4": None,
        "1\t::2::3.0::4\r": None,
        "a::2::3.0::4": "bad_number",
        "1.0::2::3.0::4": "bad_number",
        "1::2::NaN::4": "bad_number",
        "1::::3.0::4": "bad_number",
        "1::2::9.75::1704067200000": None,
        "1::2::-1::5": None,
        "1::2::4::5:: \t ::": None,
        "123456789012345678901::2::3.0::4": "bad_number",
    }
    got = {r["line"]: r["reason"] for r in parsing.classify_rating_lines(_lines(spark, list(cases))).collect()}
    assert got == cases
    parsed = {r["line_no"]: r for r in parsing.parse_rating_lines(_lines(spark, ["7 ::8::4.5:: 99\r"])).collect()}
    row = parsed[1]
    assert (row["user_id"], row["movie_id"], row["rating"], row["timestamp"]) == (7, 8, 4.5, 99)


def test_lines_partition_into_valid_and_rejected(spark):
    lines = _lines(spark, ["1::2::3::4", "", "x::1::2::3", "1::2::3::4::5", "5::6::7.5::8"])
    assert parsing.parse_rating_lines(lines).count() + parsing.quarantine_rating_lines(lines).count() == 5


def test_movie_line_rules(spark):
    lines = _lines(spark, [
        "1::Harbour Lights (1994)::Drama|Comedy|Drama",
        "2::\"North\" Road: Part Two, The (2001)::Drama",
        "3::Été (1987)::Action",
        "4::No Categories (1990)::",
        "5::Spaced ( 2000 ):: drama | Drama |  ",
        "6::Bar Only (2001)::|",
        "x7::Bad Id (2002)::Drama",
    ])
    got = {r["movie_id"]: (r["title"], r["categories"]) for r in parsing.parse_movie_lines(lines).collect()}
    assert got == {
        1: ("Harbour Lights (1994)", ["Comedy", "Drama"]),
        2: ("\"North\" Road: Part Two, The (2001)", ["Drama"]),
        3: ("Été (1987)", ["Action"]),
        5: ("Spaced ( 2000 )", ["Drama", "drama"]),
        6: ("Bar Only (2001)", None),
    }
    reasons = {r["line_no"]: r["reason"] for r in parsing.quarantine_movie_lines(lines).collect()}
    assert reasons == {4: "field_count", 7: "bad_id"}


def test_message_rules(spark):
    values = {
        None: "missing",
        "": "missing",
        " \r": "missing",
        "1::2::3.0": "field_count",
        "1:2:3.0:4": "field_count",
        "1::2::3.0::4::x": None,
        "1::2::3.0::4::": None,
        " 1 :: 2 :: 3.0 :: 4\r": None,
        "1::2::3.0::": "bad_number",
        "a::2::3.0::4": "bad_number",
        "1::2::NaN?::4": "bad_number",
        "1::2::-2.5::4": None,
    }
    rows = [("k", v, "ratings", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    got = {r["offset"]: r["reason"] for r in parsing.classify_messages(df).collect()}
    assert got == {i: reason for i, reason in enumerate(values.values())}
    decoded = parsing.decode_messages(df)
    quarantined = parsing.quarantine_messages(df)
    assert decoded.count() + quarantined.count() == len(values)


def test_profile_lines_keep_invalid_lines(spark):
    # made-up profile lines
    lines = spark.createDataFrame([('{"user_id":1,"name":" Ann ","age":30}',), ('{"name":"Bo"',), ("   ",),
                                   ('{"user_id":2,"prefs":{"categories":["War"],"newsletter":true}}',)], "line string")
    rows = parse_profile_lines(lines).collect()
    assert len(rows) == 3
    by_bad = {r["bad_line"]: r for r in rows}
    assert by_bad['{"name":"Bo"']["name"] is None
    good = [r for r in rows if r["bad_line"] is None]
    assert sorted(r["user_id"] for r in good) == [1, 2]
    assert [r["name"] for r in good if r["user_id"] == 1] == [" Ann "]
    assert [r["prefs"]["categories"] for r in good if r["user_id"] == 2] == [["War"]]


def test_profile_lines_are_one_standard_json_object(spark):
    # Made-up profiles.
    cases = {
        '{"user_id":1,"age":"30"}': (1, None, None), '{"user_id":2,"age":30.0}': (2, 30, None),
        '{"user_id":3,"age":30.5}': (3, None, None), '{"user_id":4,"age":99999999999999999999}': (4, None, None),
        ' {"user_id":5,"age":null} ': (5, None, None), '{"user_id":6,"prefs":[1]}': (6, None, None),
    }
    bad = ["{'user_id':7}", '{"user_id":8} trailing', '{"user_id":9}{}', '{"user_id":10}]', '{"user_id":11},{}', "[1]", "3",
           '{"user_id":12']
    rows = parse_profile_lines(spark.createDataFrame([(line,) for line in [*cases, *bad]], "line string")).collect()
    assert [(r["user_id"], r["age"], r["bad_line"]) for r in rows] == [*cases.values(), *((None, None, line) for line in bad)]
