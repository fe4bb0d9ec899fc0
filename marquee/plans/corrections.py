"""Jobs that correct the stored ratings after a mistake in a delivery, the log or the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import corrections
from marquee.operators.latest import ORDER, STAGE_MESSAGES, batch_order, keep_last, message_order
from marquee.operators.logs import POSITION
from marquee.plans.messages import _DECODE
from marquee.plans.streams import STREAM_INGEST_RATINGS_SQL, ingested_ratings
from marquee.session import new_run_folder
from marquee.sources.changes import ChangeTable
from marquee.sources.table_sets import TableSet
from marquee.sources.tables import read_table


def roll_back_replay(spark: SparkSession, data_dir: str, topic: str = "ratings-replay") -> DataFrame:
    """Take back what the messages of ``topic`` did to the stored ratings, and report each rating that changed."""
    table, _ = ingested_ratings(spark, data_dir, "roll_back_replay")
    unwanted = corrections.from_topic(topic)
    table.without(unwanted, f"{table.path}_repaired")
    return corrections.undone_ratings(table.changes(), unwanted)


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rejected messages that merely have single colons between their fields, and return the ratings they set.

    Each takes its own place in the log, so it replaces no newer rating. The
    other rejected messages are written to a table of their own.
    """
    table, quarantine = ingested_ratings(spark, data_dir, "recover_rejected_messages")
    recovered, rest = corrections.recover_single_colons(quarantine.ensure().read())
    table.upsert(recovered.select(*table.spec.columns, message_order().alias(ORDER)))
    ChangeTable(spark, f"{quarantine.path}_rest", quarantine.spec).upsert(rest, order=batch_order(0))
    last = keep_last(table.changes(), table.spec.key).where(F.col(f"{ORDER}.stage") == STAGE_MESSAGES).select(
        "*", F.col(f"{ORDER}.name").alias("topic"), F.col(f"{ORDER}.part").cast("int").alias("partition"),
        F.col(f"{ORDER}.pos").alias("offset"))
    return last.join(recovered.select(*POSITION), list(POSITION), "left_semi").select(
        "movie_id", "user_id", *POSITION, "rating", "timestamp")


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a catalogue without movies entered twice, together with the ratings moved to the ids that stay."""
    movies, ratings = read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "rating_by_movie")
    merged = corrections.same_movies(movies)
    tables = TableSet(spark, new_run_folder(spark, "merge_duplicate_movies"))
    tables.publish({"movies": (corrections.merged_movies(movies, merged), schemas.MOVIES.key),
                    "rating_by_movie": (corrections.moved_ratings(ratings, merged), schemas.RATING_BY_MOVIE.key)})
    stats = (tables.read("rating_by_movie").join(merged.select("movie_id"), "movie_id", "left_semi").groupBy("movie_id")
             .agg(F.count("*").alias("n"), F.avg("rating").alias("avg_rating")))
    return merged.join(stats, "movie_id", "left").select(
        "movie_id", "merged_ids", "title", "categories", F.coalesce("n", F.lit(0)).alias("n_ratings"), "avg_rating")


# Expected-result SQL (DuckDB dialect).

ROLL_BACK_REPLAY_SQL = f"""
WITH damaged AS ({STREAM_INGEST_RATINGS_SQL}),
repaired AS (
  WITH rating_messages AS (SELECT * FROM main.rating_messages WHERE topic <> 'ratings-replay')
  SELECT * FROM ({STREAM_INGEST_RATINGS_SQL}))
SELECT d.movie_id, d.user_id, CASE WHEN r.movie_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       d.rating AS undone_rating, d."timestamp" AS undone_timestamp, r.rating, r."timestamp"
FROM damaged d LEFT JOIN repaired r ON r.movie_id = d.movie_id AND r.user_id = d.user_id
WHERE r.movie_id IS NULL OR r.rating IS DISTINCT FROM d.rating OR r."timestamp" IS DISTINCT FROM d."timestamp"
"""

RECOVER_REJECTED_MESSAGES_SQL = f"""
WITH rating_messages AS (
  SELECT * REPLACE (CASE WHEN contains(value, '::') THEN value ELSE replace(value, ':', '::') END AS value)
  FROM main.rating_messages),
last AS (SELECT * FROM ({_DECODE} SELECT * FROM d) QUALIFY row_number() OVER (
           PARTITION BY movie_id, user_id ORDER BY arrival DESC, topic DESC, partition DESC, "offset" DESC) = 1)
SELECT movie_id, user_id, topic, partition, "offset", rating, "timestamp" FROM last
WHERE (topic, partition, "offset") IN (
  SELECT (topic, partition, "offset") FROM main.rating_messages WHERE NOT contains(value, '::'))
"""

MERGE_DUPLICATE_MOVIES_SQL = r"""
WITH t AS (SELECT *, lower(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS same FROM movies),
g AS (SELECT *, min(movie_id) OVER (PARTITION BY same) AS kept FROM t WHERE same <> ''
      QUALIFY count(*) OVER (PARTITION BY same) > 1),
r AS (SELECT kept, rating FROM rating_by_movie JOIN g USING (movie_id) QUALIFY row_number() OVER (
        PARTITION BY kept, user_id
        ORDER BY timestamp::HUGEINT * CASE WHEN timestamp >= 100000000000 THEN 1 ELSE 1000 END DESC NULLS LAST, movie_id) = 1),
n AS (SELECT kept, count(*) AS n_ratings, avg(rating) AS avg_rating FROM r GROUP BY kept),
c AS (SELECT kept, list(DISTINCT category ORDER BY category) AS categories
      FROM (SELECT kept, unnest(categories) AS category FROM g) WHERE category IS NOT NULL GROUP BY kept),
m AS (SELECT kept, list(movie_id ORDER BY movie_id) FILTER (WHERE movie_id <> kept) AS merged_ids FROM g GROUP BY kept)
SELECT m.kept AS movie_id, merged_ids, movies.title, c.categories, coalesce(n_ratings, 0) AS n_ratings, avg_rating
FROM m JOIN movies ON movies.movie_id = m.kept LEFT JOIN n ON n.kept = m.kept LEFT JOIN c ON c.kept = m.kept
"""
