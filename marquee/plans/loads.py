"""Loading deliveries into the stored keyed tables.

* Rating files: valid lines are upserted into the rating table in
  (file, line_no) order; rejected lines go to a quarantine folder.
* Catalogue files: valid lines replace a movie's title and categories.
* Full refresh: stored ratings, then rating files, then the message log, in
  one merge where every file line is older than every message.

Each delivery is parsed once, and each load is one shuffle by key and one write, in
as many tasks as the data need. Rejected rows are written next to the table, never
dropped silently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import category_text
from marquee.operators import parsing
from marquee.operators import ratings as rating_ops
from marquee.operators.latest import ORDER, STAGE_FILES, batch_order, keep_last, line_order, message_order
from marquee.plans.deliveries import _MOVIE_LINES, _RATING_LINES
from marquee.plans.messages import _DECODE
from marquee.plans.ratings import MOVIE_RATING_SUMMARY_SQL
from marquee.schemas import MOVIE_SUMMARY, MOVIE_SUMMARY_TEXT, MOVIES, RATING_BY_MOVIE, TableSpec
from marquee.session import new_run_folder
from marquee.sources.changes import ChangeTable
from marquee.sources.keyed import KeyedTable, seed_rows
from marquee.sources.tables import read_table, write_ordered
from marquee.sources.text_files import read_text_lines, write_text_lines

log = logging.getLogger(__name__)

RATING_COLUMNS = RATING_BY_MOVIE.columns
MOVIE_COLUMNS = MOVIES.columns
REJECTED_LINE = ["file", "line_no", "line", "reason"]
Store = KeyedTable | ChangeTable


class RatingLoadError(ValueError):
    """A rating file line has four fields but a value that is not a number."""


def rating_line_rows(lines: DataFrame) -> DataFrame:
    """Valid rating lines with their write order."""
    return parsing.parse_rating_lines(lines).select(*RATING_COLUMNS, line_order().alias(ORDER))


def message_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages with their write order."""
    return parsing.decode_messages(messages).select(*RATING_COLUMNS, message_order().alias(ORDER))


def movie_line_rows(lines: DataFrame) -> DataFrame:
    """Valid catalogue lines with their write order."""
    return parsing.parse_movie_lines(lines).select(*MOVIE_COLUMNS, line_order().alias(ORDER))


@contextmanager
def _parsed_once(classified: DataFrame, raw: Sequence[str], rejected: list, quarantine_path: str | None,
                 strict: bool = False) -> Iterator[DataFrame]:
    """A classified delivery whose rejected rows have gone to quarantine.

    The parsed rows are held until the block ends, so the quarantine, the strict
    check and the load share one parse. ``raw`` columns are only needed of rejected rows.
    """
    if not (quarantine_path or strict):
        yield classified
        return
    unwanted = F.col("reason").isNotNull()
    held = classified.withColumns({name: F.when(unwanted, F.col(name)) for name in raw}).persist()
    try:
        if strict:
            _refuse_bad_numbers(held)
        if quarantine_path:
            parsing.rejected(held, rejected).write.mode("append").parquet(quarantine_path)
        yield held
    finally:
        held.unpersist()


def _refuse_bad_numbers(classified: DataFrame) -> None:
    """Raise ``RatingLoadError`` naming a line that has four fields but a bad number."""
    bad = classified.where(F.col("reason") == parsing.BAD_NUMBER).select("file", "line_no", "line").limit(1).collect()
    if bad:
        row = bad[0]
        raise RatingLoadError(
            f"bad number in {row['file']} line {row['line_no']}: {row['line']!r}; nothing was loaded")


@contextmanager
def delivered_ratings(lines: DataFrame, quarantine_path: str | None = None, strict: bool = False) -> Iterator[DataFrame]:
    """The rows of :func:`rating_line_rows`, to be written within the block; rejected lines go to quarantine."""
    with _parsed_once(parsing.classify_rating_lines(lines), ["line"], REJECTED_LINE, quarantine_path, strict) as parsed:
        yield parsing.valid(parsed, [*RATING_COLUMNS, line_order().alias(ORDER)])


@contextmanager
def delivered_movies(lines: DataFrame, quarantine_path: str | None = None) -> Iterator[DataFrame]:
    """The rows of :func:`movie_line_rows`, to be written within the block; rejected lines go to quarantine."""
    with _parsed_once(parsing.classify_movie_lines(lines), ["line"], REJECTED_LINE, quarantine_path) as parsed:
        yield parsing.valid(parsed, [*MOVIE_COLUMNS, line_order().alias(ORDER)])


@contextmanager
def delivered_messages(messages: DataFrame, quarantine_path: str | None = None) -> Iterator[DataFrame]:
    """The rows of :func:`message_rows`, to be written within the block; undecodable messages go to quarantine."""
    with _parsed_once(parsing.classify_messages(messages), ["key", "value"], parsing.rejected_message_columns(),
                      quarantine_path) as parsed:
        yield parsing.valid(parsed, parsing.decoded_columns()).select(*RATING_COLUMNS, message_order().alias(ORDER))


def load_rating_lines(table: Store, lines: DataFrame, quarantine_path: str | None = None,
                      strict: bool = False) -> Store:
    """Upsert rating file lines into ``table``; with ``strict`` validate everything first."""
    with delivered_ratings(lines, quarantine_path, strict) as rows:
        table.upsert(rows)
    return table


def load_rating_files(spark: SparkSession, files: str, table: Store,
                      quarantine_path: str | None = None, strict: bool = False,
                      named_by_folder: bool = False) -> Store:
    """Upsert raw rating text files (``user::movie::rating::time`` lines) into ``table``.

    Lines are numbered per file across input splits (see
    ``sources.text_files``), so a later line replaces an earlier one exactly
    as with the line table.
    """
    return load_rating_lines(table, read_text_lines(spark, files, named_by_folder), quarantine_path, strict)


def load_movie_files(spark: SparkSession, files: str, table: Store,
                     quarantine_path: str | None = None, named_by_folder: bool = False) -> Store:
    """Upsert raw catalogue text files (``id::title::cat|cat`` lines) into ``table``."""
    with delivered_movies(read_text_lines(spark, files, named_by_folder), quarantine_path) as rows:
        table.upsert(rows)
    return table


# -- jobs over a data folder ------------------------------------------------

def _stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_rows(read_table(spark, data_dir, "rating_by_movie"), RATING_COLUMNS)


def _merged(run: str, spec: TableSpec, incoming: DataFrame) -> DataFrame:
    """A new table with the last of the incoming rows of each key, in as many files as the data need."""
    return write_ordered(keep_last(incoming, spec.key).select(*spec.columns), f"{run}/{spec.name}", spec.key)


def bulk_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings updated from the rating files; later lines win."""
    run = new_run_folder(spark, "bulk_load_ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    with delivered_ratings(lines, f"{run}/quarantine/rating_lines") as rows:
        return _merged(run, RATING_BY_MOVIE, _stored_ratings(spark, data_dir).unionByName(rows))


def bulk_load_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``bulk_load_ratings`` but any line with a bad number aborts the load.

    On abort the stored table is left as it was and its rows are returned.
    """
    run = new_run_folder(spark, "bulk_load_ratings_strict")
    table = ChangeTable(spark, f"{run}/rating_by_movie", RATING_BY_MOVIE)
    table.upsert(_stored_ratings(spark, data_dir))
    lines = read_table(spark, data_dir, "rating_lines")
    try:
        load_rating_lines(table, lines, f"{run}/quarantine/rating_lines", strict=True)
    except RatingLoadError as exc:
        log.error("rating load aborted: %s", exc)
    return table.read()


def bulk_load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalogue updated from the catalogue files; later lines win."""
    run = new_run_folder(spark, "bulk_load_movies")
    stored = seed_rows(read_table(spark, data_dir, "movies"), MOVIE_COLUMNS)
    lines = read_table(spark, data_dir, "movie_lines")
    with delivered_movies(lines, f"{run}/quarantine/movie_lines") as rows:
        return _merged(run, MOVIES, stored.unionByName(rows))


def load_rating_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings updated from a folder of text files, made of the rating lines; later lines win."""
    run = new_run_folder(spark, "load_rating_folder")
    write_text_lines(read_table(spark, data_dir, "rating_lines"), f"{run}/files")
    table = ChangeTable(spark, f"{run}/rating_by_movie", RATING_BY_MOVIE)
    table.upsert(_stored_ratings(spark, data_dir))
    return load_rating_files(spark, f"{run}/files", table, f"{run}/quarantine", named_by_folder=True).read()


def load_movie_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalogue updated from a folder of text files, made of the catalogue lines; later lines win."""
    run = new_run_folder(spark, "load_movie_folder")
    write_text_lines(read_table(spark, data_dir, "movie_lines"), f"{run}/files")
    table = ChangeTable(spark, f"{run}/movies", MOVIES)
    table.upsert(seed_rows(read_table(spark, data_dir, "movies"), MOVIE_COLUMNS))
    return load_movie_files(spark, f"{run}/files", table, f"{run}/quarantine", named_by_folder=True).read()


def full_rating_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings updated from the rating files and then from the message log."""
    run = new_run_folder(spark, "full_rating_store_refresh")
    lines = read_table(spark, data_dir, "rating_lines")
    messages = read_table(spark, data_dir, "rating_messages")
    with (delivered_ratings(lines, f"{run}/quarantine/rating_lines") as from_files,
          delivered_messages(messages, f"{run}/quarantine/rating_messages") as from_log):
        return _merged(run, RATING_BY_MOVIE, _stored_ratings(spark, data_dir).unionByName(from_files).unionByName(from_log))


def nightly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ratings and catalogue from their deliveries, then rebuild the movie summary."""
    ratings = full_rating_store_refresh(spark, data_dir)
    movies = bulk_load_movies(spark, data_dir)
    run = new_run_folder(spark, "nightly_summary_refresh")
    return write_ordered(rating_ops.movie_summary(ratings, movies), f"{run}/{MOVIE_SUMMARY.name}", MOVIE_SUMMARY.key)


def rating_store_audit(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Delivered ratings that the stored rating table lacks or holds with other values.

    The last delivery of each key is expected in ``stored`` (by default the
    folder's rating table); every message counts as later than every file line.
    """
    stored = read_table(spark, data_dir, "rating_by_movie") if stored is None else stored
    delivered = rating_line_rows(read_table(spark, data_dir, "rating_lines")).unionByName(
        message_rows(read_table(spark, data_dir, "rating_messages")))
    expected = keep_last(delivered, RATING_BY_MOVIE.key).select(
        *RATING_BY_MOVIE.key, F.when(F.col(f"{ORDER}.stage") == STAGE_FILES, "file").otherwise("message").alias("source"),
        F.col("rating").alias("expected_rating"), F.col("timestamp").alias("expected_timestamp"))
    held = stored.select(*RATING_BY_MOVIE.key, F.col("rating").alias("stored_rating"),
                         F.col("timestamp").alias("stored_timestamp"), F.lit(True).alias("held"))
    same = (F.col("expected_rating").eqNullSafe(F.col("stored_rating"))
            & F.col("expected_timestamp").eqNullSafe(F.col("stored_timestamp")))
    status = F.when(F.col("held").isNull(), "missing").when(~same, "different")
    return (expected.join(held, list(RATING_BY_MOVIE.key), "left").withColumn("status", status)
            .where("status is not null")
            .select(*RATING_BY_MOVIE.key, "status", "source", "expected_rating", "expected_timestamp",
                    "stored_rating", "stored_timestamp"))


def summary_refresh_partial_columns(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Write refreshed summaries into a stored summary table whose column ``genres`` another job fills.

    The refresh doesn't write ``genres``: stored movies keep theirs, new ones have none.
    """
    def as_text(rows: DataFrame) -> DataFrame:
        return rows.withColumn("categories", category_text(F.col("categories")))

    run = new_run_folder(spark, "summary_refresh_partial_columns")
    table = KeyedTable(spark, f"{run}/{MOVIE_SUMMARY_TEXT.name}", MOVIE_SUMMARY_TEXT, buckets)
    before = rating_ops.movie_summary(read_table(spark, data_dir, "rating_by_movie"), read_table(spark, data_dir, "movies"))
    table.create(as_text(before).withColumn("genres", F.col("categories")))
    table.upsert(as_text(nightly_summary_refresh(spark, data_dir)), order=batch_order(1))
    return table.read()


# Expected-result SQL (DuckDB dialect) stating what the loads return.


_VALID_LINES = _RATING_LINES + """
, v AS (SELECT file, line_no, user_id, movie_id, rating, timestamp FROM p
        WHERE n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
          AND timestamp IS NOT NULL)
"""

BULK_LOAD_RATINGS_SQL = _VALID_LINES + """
, l AS (SELECT * FROM v QUALIFY row_number() OVER (
          PARTITION BY movie_id, user_id ORDER BY file DESC, line_no DESC) = 1)
SELECT movie_id, user_id, rating, timestamp FROM l
UNION ALL
SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.movie_id = r.movie_id AND l.user_id = r.user_id)
"""

BULK_LOAD_RATINGS_STRICT_SQL = _VALID_LINES + """
, bad AS (SELECT 1 FROM p WHERE n = 4 AND (user_id IS NULL OR movie_id IS NULL OR rating IS NULL
                                          OR timestamp IS NULL)),
l AS (SELECT * FROM v QUALIFY row_number() OVER (
          PARTITION BY movie_id, user_id ORDER BY file DESC, line_no DESC) = 1),
loaded AS (
  SELECT movie_id, user_id, rating, timestamp FROM l
  UNION ALL
  SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie r
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.movie_id = r.movie_id AND l.user_id = r.user_id))
SELECT * FROM loaded WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie WHERE EXISTS (SELECT 1 FROM bad)
"""

BULK_LOAD_MOVIES_SQL = _MOVIE_LINES + """
, v AS (SELECT file, line_no, movie_id, title, CASE WHEN len(cats) > 0 THEN cats END AS categories
        FROM p WHERE n = 3 AND movie_id IS NOT NULL),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) = 1)
SELECT movie_id, title, categories FROM l
UNION ALL
SELECT movie_id, title, categories FROM movies m WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.movie_id = m.movie_id)
"""

_REFRESHED = _DECODE + """
, lines_fields AS (
  SELECT file, line_no, line, list_transform(string_split(line, '::'),
           lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f FROM rating_lines),
lk AS (SELECT *, CASE WHEN list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) IS NULL THEN 0
                 ELSE len(f) - list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) + 1 END AS n
       FROM lines_fields),
lp AS (SELECT file, line_no, n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[3] AS FLOAT) END AS rating,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
       FROM lk),
w AS (
  SELECT movie_id, user_id, rating, ts AS timestamp, 1 AS stage, 0::BIGINT AS t, file AS name,
         0::BIGINT AS part, line_no AS pos
  FROM lp WHERE n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts IS NOT NULL
  UNION ALL
  SELECT movie_id, user_id, rating, "timestamp", 2, epoch_us(arrival), topic, partition, "offset" FROM d),
l AS (SELECT * FROM w QUALIFY row_number() OVER (
        PARTITION BY movie_id, user_id ORDER BY stage DESC, t DESC, name DESC, part DESC, pos DESC) = 1),
refreshed AS (
  SELECT movie_id, user_id, rating, timestamp FROM l
  UNION ALL
  SELECT movie_id, user_id, rating, timestamp FROM rating_by_movie r
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.movie_id = r.movie_id AND l.user_id = r.user_id))
"""

FULL_RATING_STORE_REFRESH_SQL = _REFRESHED + "SELECT * FROM refreshed"

NIGHTLY_SUMMARY_REFRESH_SQL = _REFRESHED + """
, ml AS (
  SELECT file, line_no, list_transform(string_split(line, '::'),
           lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f FROM movie_lines),
mk AS (SELECT *, CASE WHEN list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) IS NULL THEN 0
                 ELSE len(f) - list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) + 1 END AS n
       FROM ml),
mp AS (SELECT file, line_no, n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
         f[2] AS title,
         list_sort(list_distinct(list_filter(list_transform(string_split(f[3], '|'),
             lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), lambda x: x <> ''))) AS cats
       FROM mk),
mv AS (SELECT * FROM mp WHERE n = 3 AND movie_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) = 1),
cat AS (
  SELECT movie_id, title, CASE WHEN len(cats) > 0 THEN cats END AS categories FROM mv
  UNION ALL
  SELECT movie_id, title, categories FROM movies m WHERE NOT EXISTS (SELECT 1 FROM mv WHERE mv.movie_id = m.movie_id))
SELECT r.movie_id, c.title, c.categories, avg(r.rating) AS avg_rating, max(r.rating) AS max_rating
FROM refreshed r JOIN cat c USING (movie_id)
GROUP BY r.movie_id, c.title, c.categories
"""

RATING_STORE_AUDIT_SQL = _REFRESHED + """
SELECT l.movie_id, l.user_id, CASE WHEN r.movie_id IS NULL THEN 'missing' ELSE 'different' END AS status,
       CASE l.stage WHEN 1 THEN 'file' ELSE 'message' END AS source,
       l.rating AS expected_rating, l.timestamp AS expected_timestamp,
       r.rating AS stored_rating, r.timestamp AS stored_timestamp
FROM l LEFT JOIN rating_by_movie r ON l.movie_id = r.movie_id AND l.user_id = r.user_id
WHERE r.movie_id IS NULL OR l.rating IS DISTINCT FROM r.rating OR l.timestamp IS DISTINCT FROM r.timestamp
"""

SUMMARY_REFRESH_PARTIAL_COLUMNS_SQL = f"""
WITH fresh AS ({NIGHTLY_SUMMARY_REFRESH_SQL}), old AS ({MOVIE_RATING_SUMMARY_SQL})
SELECT f.movie_id, f.title, array_to_string(f.categories, '|') AS categories,
       array_to_string(o.categories, '|') AS genres, f.avg_rating, f.max_rating
FROM fresh f LEFT JOIN old o ON f.movie_id = o.movie_id
"""
