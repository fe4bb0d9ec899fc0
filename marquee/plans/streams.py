"""Streaming jobs replayed over the message table of a data folder.

Each job reads ``rating_messages`` as a stream from the earliest offset,
runs the production pipeline with an ``availableNow`` trigger (so it stops
once the log is consumed) and returns its keyed result table. State,
checkpoints and tables live under a fresh folder of the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField

from marquee import ingest as command
from marquee import schemas
from marquee.operators import parsing
from marquee.operators.joins import broadcast_if_small
from marquee.operators.latest import batch_order
from marquee.plans.messages import _DECODE
from marquee.session import new_run_folder, prepare_session
from marquee.sources.changes import ChangeTable
from marquee.sources.keyed import KeyedTable, bucket_count, seed_rows
from marquee.sources.messages import MessageSource, stream_messages, table_source
from marquee.sources.tables import read_table
from marquee.streaming import ingest, log, sessions, windows
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import (
    AVAILABLE_NOW, EVERY_SECOND, drain, run_to_end, skip_empty, start_batches, start_files, stop_after_batch,
)


def _source(data_dir: str, **kwargs) -> MessageSource:
    return table_source(data_dir, **kwargs)


def _run_folder(spark: SparkSession, name: str) -> str:
    prepare_session(spark)
    return new_run_folder(spark, name)


def _changes(spark: SparkSession, run: str, spec: schemas.TableSpec) -> ChangeTable:
    return ChangeTable(spark, f"{run}/{spec.name}", spec)


def _stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_rows(read_table(spark, data_dir, "rating_by_movie"), schemas.RATING_BY_MOVIE.columns)


def stream_read_messages(spark: SparkSession, data_dir: str, topics=schemas.TOPICS,
                         starting_offsets="earliest", max_per_trigger: int | None = None) -> DataFrame:
    """The subscribed topics as a stream, landed in a folder and read back."""
    run = _run_folder(spark, "stream_read_messages")
    stream = stream_messages(spark, _source(data_dir, topics=tuple(topics), starting_offsets=starting_offsets,
                                            max_per_trigger=max_per_trigger))
    run_to_end(start_files(stream, f"{run}/messages", f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(schemas.MESSAGES).parquet(f"{run}/messages")


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings kept current from the message stream."""
    return ingested_ratings(spark, data_dir, "stream_ingest_ratings")[0].read()


def ingested_ratings(spark: SparkSession, data_dir: str, name: str) -> tuple[ChangeTable, ChangeTable]:
    """The stored ratings after the whole stream, and the messages it rejected, under a new folder of job ``name``."""
    run = _run_folder(spark, name)
    table = _changes(spark, run, schemas.RATING_BY_MOVIE)
    table.upsert(_stored_ratings(spark, data_dir))
    query = ingest.ingest_ratings(stream_messages(spark, _source(data_dir)), table, f"{run}/checkpoint",
                                  quarantine=f"{run}/quarantine", trigger=EVERY_SECOND)
    drain(query)
    return table, ingest.quarantined(spark, f"{run}/quarantine")


def stream_ingest_restartable(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Checkpointed ingest into an empty table, stopped while messages are left and started again."""
    run = _run_folder(spark, "stream_ingest_restartable")
    table = _changes(spark, run, schemas.RATING_BY_MOVIE)
    source = split_log(spark, data_dir, f"{run}/log", 1 + restarts)

    def start():
        return ingest.ingest_ratings(stream_messages(spark, source), table, f"{run}/checkpoint",
                                     quarantine=f"{run}/quarantine", trigger=EVERY_SECOND)

    for _ in range(restarts):
        stop_after_batch(start())
    drain(start())
    return table.read()


def split_log(spark: SparkSession, data_dir: str, path: str, parts: int) -> MessageSource:
    """The message table as files that a stream reads in ``parts`` micro-batches.

    Every task that reads the table writes a file of each part, so that none handles a whole part.
    """
    piece = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(parts))
    messages = read_table(spark, data_dir, "rating_messages")
    for part in range(parts):
        messages.where(piece == part).write.mode("append").parquet(path)
    files = len(spark.read.schema(schemas.MESSAGES).parquet(path).inputFiles())
    return MessageSource(path=path, max_per_trigger=-(-files // parts))


def stream_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of every micro-batch, kept beside the ingest write."""
    run = _run_folder(spark, "stream_preview")
    table = _changes(spark, run, schemas.RATING_BY_MOVIE)
    query = ingest.ingest_ratings(stream_messages(spark, _source(data_dir)), table, f"{run}/checkpoint",
                                  trigger=AVAILABLE_NOW, preview=n, preview_path=f"{run}/preview")
    run_to_end(query)
    return spark.read.parquet(f"{run}/preview")


def _enriched_run(spark: SparkSession, data_dir: str):
    run = _run_folder(spark, "stream_ingest_enriched")
    table = _changes(spark, run, schemas.MOVIES_WITH_RATINGS)
    unmatched = _changes(spark, run, schemas.UNMATCHED_RATINGS)
    movies = read_table(spark, data_dir, "movies").persist()
    try:
        query = ingest.ingest_enriched(spark, stream_messages(spark, _source(data_dir)), movies, table,
                                       unmatched, f"{run}/checkpoint", quarantine=f"{run}/quarantine",
                                       trigger=EVERY_SECOND)
        drain(query)
    finally:
        movies.unpersist()
    return table, unmatched


def stream_ingest_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined to the catalogue, kept current from the stream."""
    table, _ = _enriched_run(spark, data_dir)
    return table.read()


def stream_unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the enriched stream: ratings of unknown movies."""
    _, unmatched = _enriched_run(spark, data_dir)
    return unmatched.read()


def stream_movie_summary_upkeep(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The movie summary kept current while the stream updates the stored ratings.

    Unless given, the number of buckets follows the ratings and messages.
    """
    run = _run_folder(spark, "stream_movie_summary_upkeep")
    if buckets is None:
        buckets = bucket_count(sum(read_table(spark, data_dir, t).count() for t in ("rating_by_movie", "rating_messages")))
    ratings, summary_table, partials = (KeyedTable(spark, f"{run}/{spec.name}", spec, n) for spec, n in (
        (schemas.RATING_BY_MOVIE, buckets), (schemas.MOVIE_SUMMARY, max(1, buckets // 4)), (schemas.MOVIE_BUCKET_STATS, buckets)))
    ratings.upsert(_stored_ratings(spark, data_dir))
    upkeep = ingest.SummaryUpkeep(ratings, read_table(spark, data_dir, "movies"), summary_table, partials)
    upkeep.initialize()
    query = ingest.ingest_ratings(stream_messages(spark, _source(data_dir)), ratings, f"{run}/checkpoint",
                                  quarantine=f"{run}/quarantine", trigger=EVERY_SECOND, summary=upkeep)
    drain(query)
    return summary_table.read()


def _window_means(spark: SparkSession, data_dir: str, name: str, length_s: int, slide_s: int, time_ms=None,
                  topics=schemas.TOPICS, keys=("movie_id",), key_type: DataType = LongType(), prepare=lambda decoded: decoded) -> DataFrame:
    """Means per window, added up from the sums that the stream left. ``prepare`` gives decoded messages their keys."""
    run = _run_folder(spark, name)
    spec = windows.batch_sums_spec([StructField(k, key_type) for k in keys])
    sums, seen = _changes(spark, run, spec), SeenPositions(spark, f"{run}/seen")
    time_ms = F.unix_millis("arrival") if time_ms is None else time_ms
    run_to_end(windows.add_up_slots(
        stream_messages(spark, _source(data_dir, topics=tuple(topics))), sums, seen, f"{run}/checkpoint",
        lambda fresh: windows.slot_sums(prepare(parsing.decode_messages(fresh)), keys, time_ms, slide_s), AVAILABLE_NOW))
    return windows.means_from_slots(sums.read(), keys, length_s, slide_s)


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie over 60 s of arrivals, every 5 s."""
    return _window_means(spark, data_dir, "stream_sliding_average", 60, 5)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and distinct movies per sliding window end."""
    return windows.window_counts(_window_means(spark, data_dir, "stream_window_counts", 60, 5))


def stream_tumbling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie per minute of arrival."""
    return _window_means(spark, data_dir, "stream_tumbling_average", 60, 60)


def stream_sliding_average_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding mean per movie placed by the time carried in live messages."""
    return _window_means(spark, data_dir, "stream_sliding_average_event_time", 60, 5, time_ms=F.col("timestamp"),
                         topics=("ratings",))


def stream_category_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 60 s mean rating per category of the enriched stream."""
    catalogue = read_table(spark, data_dir, "movies").select(
        "movie_id", F.explode(F.array_distinct("categories")).alias("category")).persist()
    side = broadcast_if_small(catalogue)
    try:
        return _window_means(spark, data_dir, "stream_category_sliding_average", 60, 5, keys=("category",), key_type=StringType(),
                             prepare=lambda decoded: decoded.join(side, "movie_id").where("category is not null"))
    finally:
        catalogue.unpersist()


def stream_top_movies_per_minute(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most rated movies of each minute of arrivals."""
    return windows.top_k(_window_means(spark, data_dir, "stream_top_movies_per_minute", 60, 60), k)


def stream_topic_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and minute of arrival: messages, repeated deliveries and undecodable ones."""
    run = _run_folder(spark, "stream_topic_minute_counts")
    counts, seen = _changes(spark, run, schemas.TOPIC_SLOT_COUNTS).ensure(), SeenPositions(spark, f"{run}/seen")
    slot = windows.slot_of(F.unix_millis("timestamp"), 60)

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.unseen(batch, batch_id) as fresh:
            kinds = batch.select("topic", slot.alias("slot"), F.lit("row").alias("kind")).unionByName(
                parsing.classify_messages(fresh).select("topic", slot.alias("slot"), F.when(
                    F.col("reason").isNull(), "message").otherwise("rejected").alias("kind")))
            summed = kinds.groupBy("topic", "slot").agg(
                F.count_if(F.col("kind") == "row").alias("n_rows"), F.count_if(F.col("kind") != "row").alias("n_messages"),
                F.count_if(F.col("kind") == "rejected").alias("n_rejected"))
            counts.upsert(summed.withColumn("batch_id", F.lit(batch_id)), order=batch_order(batch_id))

    run_to_end(start_batches(stream_messages(spark, _source(data_dir)), skip_empty(process), f"{run}/checkpoint",
                             AVAILABLE_NOW, "append"))
    total = counts.read().groupBy("topic", (F.col("slot") + 60_000).alias("timestamp")).agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_messages", "n_rejected")))
    return total.select("topic", "timestamp", "n_messages", (F.col("n_rows") - F.col("n_messages")).alias("n_copies"), "n_rejected")


def stream_user_sessions(spark: SparkSession, data_dir: str, pause_s: int = 600) -> DataFrame:
    """Each user's live ratings in sessions that a pause ends."""
    run = _run_folder(spark, "stream_user_sessions")
    slots, seen = _changes(spark, run, schemas.SESSION_SLOTS), SeenPositions(spark, f"{run}/seen")
    run_to_end(sessions.start_sessions(stream_messages(spark, _source(data_dir, topics=("ratings",))), slots, seen,
                                       f"{run}/checkpoint", pause_s, AVAILABLE_NOW))
    return sessions.sessions_from_slots(slots.read(), pause_s)


def run_rating_ingest(spark: SparkSession, data_dir: str, topics: str = "ratings", debug: str = "false") -> DataFrame:
    """What the ingest command leaves in its table once it has read the whole message log."""
    run = _run_folder(spark, "run_rating_ingest")
    args = command.arguments([_source(data_dir).path, f"{run}/checkpoint", debug, "--topics", topics])
    query, table = command.start(spark, args)
    drain(query)
    return table.read()


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per sliding 60 s window of arrivals."""
    run = _run_folder(spark, "approx_distinct_users_per_window")
    sketches = _changes(spark, run, schemas.SLOT_USERS)
    run_to_end(windows.start_user_sketches(stream_messages(spark, _source(data_dir)), sketches, f"{run}/checkpoint",
                                           trigger=AVAILABLE_NOW))
    return windows.distinct_users_by_window(sketches.read())


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with copies of a position removed, written as a stream."""
    run = _run_folder(spark, "stream_distinct_messages")
    run_to_end(log.start_distinct_log(stream_messages(spark, _source(data_dir)), f"{run}/messages",
                                      f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return ChangeTable(spark, f"{run}/messages", schemas.DISTINCT_MESSAGES).read()


def archive_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages landed by arrival date and hour, each position once."""
    run = _run_folder(spark, "archive_decoded_messages")
    run_to_end(log.start_archive(stream_messages(spark, _source(data_dir)), f"{run}/archive",
                                 f"{run}/checkpoint", quarantine=f"{run}/quarantine", trigger=AVAILABLE_NOW))
    return log.archived(spark, f"{run}/archive")


# Expected-result SQL (DuckDB dialect): what each stream holds once the whole log
# has been processed. ``d`` is the decoded log (see plans.messages).


STREAM_READ_MESSAGES_SQL = 'SELECT key, value, topic, partition, "offset", "timestamp" FROM rating_messages'

STREAM_DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM rating_messages
"""

_LAST_MESSAGE = _DECODE + """
, l AS (SELECT * FROM d QUALIFY row_number() OVER (
          PARTITION BY movie_id, user_id ORDER BY arrival DESC, topic DESC, partition DESC, "offset" DESC) = 1)
"""

RUN_RATING_INGEST_SQL = _DECODE + """
SELECT movie_id, user_id, rating, "timestamp" FROM d WHERE topic = 'ratings' QUALIFY row_number() OVER (
  PARTITION BY movie_id, user_id ORDER BY arrival DESC, partition DESC, "offset" DESC) = 1
"""

STREAM_USER_SESSIONS_SQL = _DECODE + """
, u AS (SELECT DISTINCT partition, "offset", arrival, user_id, movie_id FROM d WHERE topic = 'ratings'),
b AS (SELECT *, coalesce(epoch_us(arrival) - epoch_us(lag(arrival) OVER w) > 600000000, true) AS begins
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY arrival, partition, "offset")),
placed AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY arrival, partition, "offset") AS session FROM b)
SELECT user_id, min(arrival) AS session_start, max(arrival) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies
FROM placed GROUP BY user_id, session
"""

STREAM_INGEST_RESTARTABLE_SQL = _LAST_MESSAGE + """
SELECT movie_id, user_id, rating, "timestamp" FROM l
"""

_INGESTED = _LAST_MESSAGE + """
, ingested AS (
  SELECT movie_id, user_id, rating, "timestamp" FROM l
  UNION ALL
  SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie r
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.movie_id = r.movie_id AND l.user_id = r.user_id))
"""

STREAM_INGEST_RATINGS_SQL = _INGESTED + "SELECT * FROM ingested"

STREAM_MOVIE_SUMMARY_UPKEEP_SQL = _INGESTED + """
SELECT i.movie_id, m.title, m.categories, avg(i.rating) AS avg_rating, max(i.rating) AS max_rating
FROM ingested i JOIN movies m USING (movie_id)
GROUP BY i.movie_id, m.title, m.categories
"""

STREAM_INGEST_ENRICHED_SQL = _DECODE + """
, l AS (SELECT * FROM d SEMI JOIN movies USING (movie_id) QUALIFY row_number() OVER (
          PARTITION BY movie_id, user_id ORDER BY arrival DESC, topic DESC, partition DESC, "offset" DESC) = 1)
SELECT l.movie_id, m.categories, m.title, l.user_id, l.rating, l."timestamp"
FROM l JOIN movies m USING (movie_id)
"""

STREAM_UNMATCHED_RATINGS_SQL = _DECODE + """
SELECT DISTINCT topic, partition, "offset", user_id, movie_id, rating, "timestamp" FROM d
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""

_ARRIVAL_POSITIONS = _DECODE + """
, u AS (SELECT DISTINCT topic, partition, "offset", arrival, user_id, movie_id, rating,
               epoch_ms(arrival) AS t FROM d)
"""

STREAM_SLIDING_AVERAGE_SQL = _ARRIVAL_POSITIONS + """
SELECT movie_id, (t // 5000 + k) * 5000 AS "timestamp", avg(rating) AS average_rating, count(*) AS n
FROM u CROSS JOIN range(1, 13) AS w(k) GROUP BY ALL
"""

STREAM_WINDOW_COUNTS_SQL = _ARRIVAL_POSITIONS + """
SELECT (t // 5000 + k) * 5000 AS "timestamp", count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM u CROSS JOIN range(1, 13) AS w(k) GROUP BY ALL
"""

STREAM_TUMBLING_AVERAGE_SQL = _ARRIVAL_POSITIONS + """
SELECT movie_id, (t // 60000 + 1) * 60000 AS "timestamp", avg(rating) AS average_rating, count(*) AS n
FROM u GROUP BY ALL
"""

STREAM_SLIDING_AVERAGE_EVENT_TIME_SQL = _DECODE + """
, u AS (SELECT DISTINCT topic, partition, "offset", movie_id, rating, "timestamp" AS t FROM d
        WHERE topic = 'ratings')
SELECT movie_id, (floor(t / 5000)::BIGINT + k) * 5000 AS "timestamp", avg(rating) AS average_rating,
       count(*) AS n
FROM u CROSS JOIN range(1, 13) AS w(k) GROUP BY ALL
"""

STREAM_CATEGORY_SLIDING_AVERAGE_SQL = _ARRIVAL_POSITIONS + """
, c AS (SELECT movie_id, unnest(list_distinct(categories)) AS category FROM movies)
SELECT c.category, (u.t // 5000 + k) * 5000 AS "timestamp", avg(u.rating) AS average_rating, count(*) AS n
FROM u JOIN c USING (movie_id) CROSS JOIN range(1, 13) AS w(k) GROUP BY ALL
"""

STREAM_TOP_MOVIES_PER_MINUTE_SQL = _ARRIVAL_POSITIONS + """
, c AS (SELECT (t // 60000 + 1) * 60000 AS "timestamp", movie_id, count(*) AS n FROM u GROUP BY ALL)
SELECT "timestamp", rank, movie_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY n DESC, movie_id)::INTEGER AS rank FROM c)
WHERE rank <= 10
"""

STREAM_TOPIC_MINUTE_COUNTS_SQL = _DECODE + """
, pos AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM rating_messages),
ok AS (SELECT DISTINCT topic, partition, "offset" FROM d),
r AS (SELECT topic, (epoch_ms("timestamp") // 60000 + 1) * 60000 AS e, count(*) AS n_rows
      FROM rating_messages GROUP BY ALL),
q AS (SELECT pos.topic, (epoch_ms(pos."timestamp") // 60000 + 1) * 60000 AS e, count(*) AS n_messages,
             count(*) FILTER (WHERE ok.topic IS NULL) AS n_rejected
      FROM pos LEFT JOIN ok USING (topic, partition, "offset") GROUP BY ALL)
SELECT r.topic, r.e AS "timestamp", q.n_messages, r.n_rows - q.n_messages AS n_copies, q.n_rejected
FROM r JOIN q USING (topic, e)
"""

ARCHIVE_DECODED_MESSAGES_SQL = _DECODE + """
SELECT DISTINCT topic, partition, "offset", arrival::TIMESTAMP AS arrival, user_id, movie_id, rating,
       "timestamp", arrival::DATE AS arrival_date, hour(arrival)::INTEGER AS arrival_hour
FROM d
"""
