"""Batch jobs over the rating message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import logs, parsing, sketches
from marquee.session import new_run_folder
from marquee.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable message as a typed rating with its log position."""
    return parsing.decode_messages(_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the undecodable messages to a quarantine folder and return them."""
    path = f"{new_run_folder(spark, 'quarantine')}/rating_messages"
    parsing.quarantine_messages(_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def message_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, positions, copies and producer resends."""
    return logs.duplicate_report(_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, topic: str = "ratings") -> DataFrame:
    """Per hour of arrival, how far live events lag the time they carry."""
    decoded = parsing.decode_messages(_messages(spark, data_dir).where(F.col("topic") == topic))
    return logs.lateness_by_hour(decoded)


def rating_mean_stamped(spark: SparkSession, data_dir: str, at_ms: int = 1773532800000) -> DataFrame:
    """Mean rating per movie over the decoded log, stamped with ``at_ms``."""
    return logs.mean_stamped(parsing.decode_messages(_messages(spark, data_dir)), at_ms)


def rating_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a user's rating of a movie has had in the log, with the time span in which it was current."""
    return logs.value_versions(parsing.decode_messages(_messages(spark, data_dir)))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per movie over the decoded log."""
    return sketches.distinct_raters(parsing.decode_messages(_messages(spark, data_dir)))


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Movies with at least ``phi`` of all decoded positions."""
    return sketches.heavy_hitters(parsing.decode_messages(_messages(spark, data_dir)), phi)


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median stored rating per movie with the exact count."""
    return sketches.median_rating(read_table(spark, data_dir, "rating_by_movie"))


# Expected-result SQL (DuckDB dialect). A message decodes when its trimmed '::'
# fields number at least four and the first four are numbers.

_DECODE = """
WITH s AS (
  SELECT *, list_transform(string_split(value, '::'),
              lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f
  FROM rating_messages),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[3] AS FLOAT) END AS rating,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM s),
d AS (
  SELECT topic, partition, "offset", "timestamp" AS arrival, user_id, movie_id, rating, ts AS "timestamp"
  FROM p
  WHERE value IS NOT NULL AND len(f) >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IS NOT NULL AND ts IS NOT NULL)
"""

DECODE_MESSAGES_SQL = _DECODE + "SELECT * FROM d"

QUARANTINE_BAD_MESSAGES_SQL = _DECODE + """
SELECT topic, partition, "offset", "timestamp" AS arrival, key, value,
       CASE WHEN value IS NULL OR regexp_full_match(value, '[\\x00-\\x20]*') THEN 'missing'
            WHEN len(f) < 4 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM p
WHERE NOT (value IS NOT NULL AND len(f) >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
           AND rating IS NOT NULL AND ts IS NOT NULL)
"""

MESSAGE_DUPLICATE_REPORT_SQL = """
WITH pos AS (SELECT DISTINCT topic, partition, "offset", key, value FROM rating_messages),
r AS (SELECT topic, partition, count(*) AS n_rows FROM rating_messages GROUP BY ALL),
p AS (SELECT topic, partition, count(*) AS n_positions FROM pos GROUP BY ALL),
e AS (SELECT topic, partition, sum(c - 1) AS n_resent FROM (
        SELECT topic, partition, key, value, count(*) AS c FROM pos
        WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT r.topic, r.partition, r.n_rows, p.n_positions, r.n_rows - p.n_positions AS n_copies,
       coalesce(e.n_resent, 0)::BIGINT AS n_resent
FROM r JOIN p USING (topic, partition) LEFT JOIN e USING (topic, partition)
"""

RATING_CHANGE_HISTORY_SQL = _DECODE + """
, o AS (SELECT *, lag(rating) OVER w AS r0, lag("timestamp") OVER w AS t0 FROM (SELECT DISTINCT * FROM d)
        WINDOW w AS (PARTITION BY movie_id, user_id ORDER BY arrival, topic, partition, "offset"))
SELECT movie_id, user_id, row_number() OVER w::INTEGER AS version, rating, "timestamp",
       arrival AS valid_from, lead(arrival) OVER w AS valid_to
FROM o WHERE t0 IS NULL OR rating <> r0 OR "timestamp" <> t0
WINDOW w AS (PARTITION BY movie_id, user_id ORDER BY arrival, topic, partition, "offset")
"""

LATE_ARRIVAL_REPORT_SQL = _DECODE + """
SELECT date_trunc('hour', arrival)::TIMESTAMP AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE lag_ms > 60000) AS n_late, count(*) FILTER (WHERE lag_ms < 0) AS n_ahead,
       max(lag_ms) AS max_lag_ms
FROM (SELECT DISTINCT topic, partition, "offset", arrival,
             epoch_ms(arrival) - "timestamp" AS lag_ms FROM d WHERE topic = 'ratings')
GROUP BY ALL
"""

RATING_MEAN_STAMPED_SQL = _DECODE + """
SELECT movie_id, avg(rating) AS average_rating, 1773532800000::BIGINT AS "timestamp"
FROM (SELECT DISTINCT topic, partition, "offset", movie_id, rating FROM d) GROUP BY movie_id
"""
