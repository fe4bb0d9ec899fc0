"""Streams equal their batch form however the log is cut, and survive restarts."""

from __future__ import annotations

import glob
import os
import shutil
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.latest import ORDER, STAGE_MESSAGES, message_order, write_order
from marquee.operators import parsing
from marquee.plans.streams import ARCHIVE_DECODED_MESSAGES_SQL, STREAM_SLIDING_AVERAGE_SQL
from marquee.schemas import RATING_BY_MOVIE, SLOT_USERS
from marquee.sources.changes import ChangeTable
from marquee.sources.keyed import KeyedTable
from marquee.sources.messages import MessageSource, stream_messages
from marquee.sources.tables import read_table
from marquee.streaming import ingest, log, positions, windows
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import AVAILABLE_NOW, run_to_end
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows


def _split_log(spark, small_dir, folder, parts, by_time):
    """Write the message table as ``parts`` files, in time order or scattered by hash.

    Files get increasing modification times, which is the order a file stream
    reads them in; one file is one micro-batch.
    """
    msgs = read_table(spark, small_dir, "rating_messages")
    if by_time:
        piece = F.ntile(parts).over(Window.orderBy("timestamp", "offset")) - 1
    else:
        piece = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(parts))
    tagged = msgs.withColumn("_piece", piece).persist()
    os.makedirs(f"{folder}/log")
    for p in range(parts):
        out = f"{folder}/in/part-{p:03d}"
        tagged.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(out)
        (written,) = glob.glob(f"{out}/*.parquet")
        target = f"{folder}/log/piece-{p:03d}.parquet"
        shutil.copy(written, target)
        os.utime(target, (1_700_000_000 + p, 1_700_000_000 + p))
    tagged.unpersist()
    return MessageSource(format="parquet", path=f"{folder}/log", max_per_trigger=1)


def _batch_ingest(spark, small_dir, path):
    table = KeyedTable(spark, path, RATING_BY_MOVIE, 4)
    decoded = parsing.decode_messages(read_table(spark, small_dir, "rating_messages"))
    table.upsert(decoded.select(*RATING_BY_MOVIE.columns, message_order().alias(ORDER)))
    return rows_of(table.read())


class _FailOnce:
    """Raises after the write of one micro-batch, before it is committed, the first time only."""

    def __init__(self, batch_id):
        self.batch_id, self.failed = batch_id, False

    def refresh(self, buckets, touched, batch_id):
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("injected failure after the write")


def test_ingest_is_independent_of_batch_cuts_and_restarts(spark, small_dir, scratch):
    source = _split_log(spark, small_dir, scratch, parts=5, by_time=False)
    expected = _batch_ingest(spark, small_dir, f"{scratch}/batch")
    table = ChangeTable(spark, f"{scratch}/stream", RATING_BY_MOVIE)
    failing = _FailOnce(batch_id=2)
    query = ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp",
                                  trigger=AVAILABLE_NOW, summary=failing)
    with pytest.raises(Exception):
        run_to_end(query)
    assert failing.failed
    # restart on the same checkpoint: the failed batch is replayed, nothing is lost
    query = ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp",
                                  trigger=AVAILABLE_NOW, summary=failing)
    run_to_end(query)
    assert query.lastProgress is not None
    assert rows_of(table.read()) == expected
    # a restart with nothing new changes nothing
    run_to_end(ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp",
                                     trigger=AVAILABLE_NOW))
    assert rows_of(table.read()) == expected


@pytest.mark.parametrize("by_time", [True, False])
def test_sliding_average_over_many_batches(spark, small_dir, scratch, by_time):
    """In any order of the log; one micro-batch fails after its write and is repeated."""
    source = _split_log(spark, small_dir, scratch, parts=4, by_time=by_time)
    spec = windows.batch_sums_spec([RATING_BY_MOVIE.schema["movie_id"]])
    sums, seen, runs = ChangeTable(spark, f"{scratch}/sums", spec), SeenPositions(spark, f"{scratch}/seen"), []

    def summed(fresh):
        runs.append(1)
        return windows.slot_sums(parsing.decode_messages(fresh), ["movie_id"], F.unix_millis("arrival"), 5)

    def start(seen):
        return windows.add_up_slots(stream_messages(spark, source), sums, seen, f"{scratch}/cp", summed, AVAILABLE_NOW)

    class Failing(SeenPositions):
        @contextmanager
        def unseen(self, messages, batch_id):
            with super().unseen(messages, batch_id) as fresh:
                yield fresh
            if batch_id == 2:
                raise RuntimeError("injected failure after the write")

    with pytest.raises(Exception):
        run_to_end(start(Failing(spark, f"{scratch}/seen")))
    run_to_end(start(seen))
    assert len(runs) == 5
    expected, _ = sql_rows(duck(small_dir), STREAM_SLIDING_AVERAGE_SQL)
    assert rows_of(windows.means_from_slots(sums.read(), ["movie_id"], 60, 5)) == expected
    positions = read_table(spark, small_dir, "rating_messages").select("topic", "partition", "offset").distinct()
    last = seen.before(99)
    assert last.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == positions.count()
    in_a_row = positions.withColumn("gap", F.col("offset") - F.row_number().over(
        Window.partitionBy("topic", "partition").orderBy("offset"))).select("topic", "partition", "gap").distinct().count()
    assert last.count() == in_a_row  # as many intervals as runs without a gap


def test_positions_are_new_once_and_intervals_end_with_their_span(spark, scratch, monkeypatch):
    monkeypatch.setattr(positions, "SPAN", 10)
    seen = SeenPositions(spark, scratch + "/seen")
    batches = [[3, 4, 4, 9], [5, 4, 12, 10, 9, -1], [6, 7, 8, 11]]

    def new_in(offsets, batch_id, seen):
        rows = spark.createDataFrame([("t", 0, o, "x") for o in offsets], "topic string, partition int, offset long, value string")
        with seen.unseen(rows, batch_id) as fresh:
            return sorted(r["offset"] for r in fresh.collect())

    assert [new_in(b, i, seen) for i, b in enumerate(batches)] == [[3, 4, 9], [-1, 5, 10, 12], [6, 7, 8, 11]]
    assert sorted((r["first"], r["last"]) for r in seen.before(3).collect()) == [(-1, -1), (3, 9), (10, 12)]
    # A repeated batch, in a new process, finds what it found before.
    assert new_in(batches[1], 1, SeenPositions(spark, scratch + "/seen")) == [-1, 5, 10, 12]


def test_small_writes_leave_earlier_files_alone(spark, scratch):
    table = ChangeTable(spark, f"{scratch}/ratings", RATING_BY_MOVIE).ensure()
    rows = spark.range(2000).selectExpr("id % 100 movie_id", "id user_id", "1.0f rating", "id timestamp")
    table.upsert(rows, order=write_order(STAGE_MESSAGES, t=F.lit(1)))
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/*")}
    change = rows.limit(200).withColumn("rating", F.lit(2.0))
    for order in (5, 5, 0):  # the same batch again, and an older one
        table.upsert(change if order else change.withColumn("rating", F.lit(9.0)), order=write_order(STAGE_MESSAGES, t=F.lit(order)))
    assert before.items() <= {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/*")}.items() | {
        (f, t) for f, t in before.items() if "_SUCCESS" in f}
    assert table.read().groupBy("rating").count().orderBy("rating").collect() == [(1.0, 1800), (2.0, 200)]
    compacted = table.compacted(f"{scratch}/compacted")
    assert compacted.changes().count() == 2000 and rows_of(compacted.read()) == rows_of(table.read())
    with pytest.raises(Exception):
        table.upsert(rows.withColumn("user_id", F.lit(None)), order=write_order(STAGE_MESSAGES))


def test_preview_shows_rows_of_each_batch(spark, small_dir, scratch):
    source = _split_log(spark, small_dir, scratch, parts=3, by_time=True)
    table = ChangeTable(spark, f"{scratch}/stream", RATING_BY_MOVIE)
    run_to_end(ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp", trigger=AVAILABLE_NOW,
                                     preview=4, preview_path=f"{scratch}/preview"))
    shown = spark.read.parquet(f"{scratch}/preview")
    assert {r["batch_id"]: r["count"] for r in shown.groupBy("batch_id").count().collect()} == {0: 4, 1: 4, 2: 4}
    log = read_table(spark, small_dir, "rating_messages")
    assert shown.join(log, ["topic", "partition", "offset"], "left_anti").count() == 0


def test_window_edges(spark, scratch):
    # made-up ratings at fixed times after 2024-01-01 00:00:00 UTC
    base = 1704067200000
    rows = [(1, 4.0, 0), (1, 2.0, 4999), (1, 5.0, 5000), (2, 1.0, 61000)]
    df = spark.createDataFrame(
        [("ratings", 0, i, m, 7, r, base + t) for i, (m, r, t) in enumerate(rows)],
        "topic string, partition int, offset bigint, movie_id bigint, user_id bigint, rating float, ms bigint",
    ).withColumn("arrival", F.timestamp_millis("ms"))
    got = {(r["movie_id"], (r["timestamp"] - base) // 1000): (round(r["average_rating"], 6), r["n"])
           for r in windows.mean_by_window(df).collect()}
    assert len(got) == 25
    assert got[(1, 5)] == (3.0, 2)
    assert all(got[(1, s)] == (round(11 / 3, 6), 3) for s in range(10, 61, 5))
    assert got[(1, 65)] == (5.0, 1)
    assert all(got[(2, s)] == (1.0, 1) for s in range(65, 121, 5))


def test_windows_are_added_up_without_exchanging_them(spark, monkeypatch):
    monkeypatch.setattr(windows, "STRETCH", 2)  # many cuts in a short time
    largest = (1 << 63) // 5000 * 5000
    slots = [(i % 3 or None, 5000 * (i * i % 401 - 200), i / 4, 1 + i % 2) for i in range(150)]  # some in several batches
    slots += [(1, largest - 10000, 2.0, 1), (1, largest, 4.0, 1), (1, -largest, 3.0, 1), (2, 5000, None, 1)]
    rows = spark.createDataFrame(slots, "movie_id long, slot long, rating_sum double, n long")
    expected = {}
    for movie, slot, total, n in slots:
        for end in range(slot + 5000, slot + 60001, 5000):
            if end < 1 << 63:
                before = expected.get((movie, end), (0, 0))
                expected[movie, end] = (before[0] + (total or 0), before[1] + n)
    means = windows.means_from_slots(rows, ["movie_id"], 60, 5)
    got = means.where("average_rating is not null").collect()
    assert len(got) == len({(r["movie_id"], r["timestamp"]) for r in got}) == len(expected)
    assert all(expected[r["movie_id"], r["timestamp"]] == (pytest.approx(r["average_rating"] * r["n"]), r["n"]) for r in got)
    plan = means._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    alone = windows.means_from_slots(rows.where("rating_sum is null"), ["movie_id"], 60, 5).collect()
    assert len(alone) == 12 and {(r["average_rating"], r["n"]) for r in alone} == {(None, 1)}


def test_stream_reads_chosen_topics_from_given_offsets(spark, small_dir, scratch):
    source = _split_log(spark, small_dir, scratch, parts=2, by_time=True)
    first = {r["partition"]: r["m"] for r in read_table(spark, small_dir, "rating_messages")
             .where("topic = 'ratings'").groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    later = MessageSource(format="parquet", path=source.path, topics=("ratings",),
                          starting_offsets={"ratings": first})
    from marquee.sources.messages import read_messages
    rows = read_messages(spark, later).collect()
    assert rows and all(r["topic"] == "ratings" and r["offset"] >= first[r["partition"]] for r in rows)
    assert os.path.isdir(f"{scratch}/log")


def test_stream_quarantine_holds_every_undecodable_message(spark, small_dir, scratch):
    source = _split_log(spark, small_dir, scratch, parts=3, by_time=False)
    table = KeyedTable(spark, f"{scratch}/stream", RATING_BY_MOVIE, 4)
    run_to_end(ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp",
                                     quarantine=f"{scratch}/quarantine", trigger=AVAILABLE_NOW))
    position = ["topic", "partition", "offset", "reason"]
    got = rows_of(ingest.quarantined(spark, f"{scratch}/quarantine").read().select(*position))
    expected = rows_of(parsing.quarantine_messages(read_table(spark, small_dir, "rating_messages")).select(*position).distinct())
    assert got == expected


def test_ingest_parses_each_message_once(spark, small_dir, scratch, monkeypatch):
    source, classify = _split_log(spark, small_dir, scratch, parts=2, by_time=False), parsing.classify_messages
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        parsed.add(1)
        return value

    monkeypatch.setattr(parsing, "classify_messages", lambda batch: classify(batch.withColumn("value", counted("value"))))
    table = ChangeTable(spark, f"{scratch}/stream", RATING_BY_MOVIE)
    run_to_end(ingest.ingest_ratings(stream_messages(spark, source), table, f"{scratch}/cp",
                                     quarantine=f"{scratch}/quarantine", trigger=AVAILABLE_NOW))
    assert parsed.value == read_table(spark, small_dir, "rating_messages").count()


def test_folder_tables_and_one_partition_per_batch_lose_nothing(spark, small_dir, scratch):
    """The log is a folder of files, read one log partition after the other."""
    log = read_table(spark, small_dir, "rating_messages")
    for topic, partition in sorted({(r[0], r[1]) for r in log.select("topic", "partition").distinct().collect()}):
        part = log.where((F.col("topic") == topic) & (F.col("partition") == partition))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/rating_messages.parquet")
    from marquee.sources.messages import stream_messages, table_source
    from marquee.streaming.log import start_distinct_log
    stream = stream_messages(spark, table_source(scratch, max_per_trigger=1))
    run_to_end(start_distinct_log(stream, f"{scratch}/distinct", f"{scratch}/cp", AVAILABLE_NOW))
    kept = spark.read.parquet(f"{scratch}/distinct").count()
    assert kept == log.select("topic", "partition", "offset").distinct().count()


def test_archive_holds_each_position_once_when_batches_are_repeated(spark, small_dir, scratch):
    source = _split_log(spark, small_dir, scratch, parts=3, by_time=False)
    for checkpoint in ("first", "lost"):  # without its checkpoint the query reads everything again
        run_to_end(log.start_archive(stream_messages(spark, source), f"{scratch}/archive", f"{scratch}/{checkpoint}",
                                     f"{scratch}/quarantine", AVAILABLE_NOW))
    expected, _ = sql_rows(duck(small_dir), ARCHIVE_DECODED_MESSAGES_SQL)
    assert rows_of(log.archived(spark, f"{scratch}/archive")) == expected
    plan = log.archived(spark, f"{scratch}/archive").where("arrival_hour = 3")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(arrival_hour" in plan


def test_users_are_counted_once_over_batches(spark, scratch):
    made_up = [("u", "ratings", 0, o, f"{o % 40}::7::3.5::{o}", 1_700_000_000 + o % 9) for o in range(400)]
    rows = spark.createDataFrame(made_up, "key string, topic string, partition int, offset long, value string, s long")
    rows = rows.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"))
    for _ in range(2):  # every message twice, in two micro-batches
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    sketches = ChangeTable(spark, f"{scratch}/sketches", SLOT_USERS)
    source = MessageSource(format="parquet", path=f"{scratch}/log", max_per_trigger=1)
    run_to_end(windows.start_user_sketches(stream_messages(spark, source), sketches, f"{scratch}/cp", trigger=AVAILABLE_NOW))
    found = {r[0]: r[1] for r in windows.distinct_users_by_window(sketches.read()).collect()}
    assert len(found) == 13 and found[1_700_000_010_000] == 40
