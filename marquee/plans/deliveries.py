"""Parsing, quarantine and comparison jobs over rating and catalogue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import logs, parsing
from marquee.session import new_run_folder
from marquee.sources.tables import read_table


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating file lines as typed ratings with their position."""
    return parsing.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def quarantine_bad_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating file lines the loader skips to a quarantine folder and return them."""
    path = f"{new_run_folder(spark, 'quarantine')}/rating_lines"
    parsing.quarantine_rating_lines(read_table(spark, data_dir, "rating_lines")).write.parquet(path)
    return spark.read.parquet(path)


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid catalogue lines as movies with a category set and their position."""
    return parsing.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))


def catalogue_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered movie classified as new, changed or same against the catalogue."""
    return logs.delivery_diff(parsing.parse_movie_lines(read_table(spark, data_dir, "movie_lines")),
                              read_table(spark, data_dir, "movies"))


# Expected-result SQL (DuckDB dialect) for the parsing rules: trim characters up to
# U+0020, drop trailing empty fields, then require the field count and numbers.

_TRIMMED_FIELDS = """
  list_transform(string_split(line, '::'),
                 lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
"""

_KEPT = """
  CASE WHEN list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) IS NULL THEN 0
       ELSE len(f) - list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) + 1 END
"""

_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_NUM = ("CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST({x} AS FLOAT) END")

_RATING_LINES = f"""
WITH s AS (SELECT file, line_no, line, {_TRIMMED_FIELDS} AS f FROM rating_lines),
k AS (SELECT *, {_KEPT} AS n FROM s),
p AS (SELECT file, line_no, line, n,
             {_INT.format(x='f[1]')} AS user_id, {_INT.format(x='f[2]')} AS movie_id,
             {_NUM.format(x='f[3]')} AS rating, {_INT.format(x='f[4]')} AS timestamp FROM k)
"""

PARSE_RATING_LINES_SQL = _RATING_LINES + """
SELECT file, line_no, user_id, movie_id, rating, timestamp FROM p
WHERE n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL
"""

QUARANTINE_BAD_RATING_LINES_SQL = _RATING_LINES + """
SELECT file, line_no, line, CASE WHEN n <> 4 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM p
WHERE n <> 4 OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR timestamp IS NULL
"""

_MOVIE_LINES = f"""
WITH s AS (SELECT file, line_no, line, {_TRIMMED_FIELDS} AS f FROM movie_lines),
k AS (SELECT *, {_KEPT} AS n FROM s),
p AS (SELECT file, line_no, n, {_INT.format(x='f[1]')} AS movie_id, f[2] AS title,
             list_sort(list_distinct(list_filter(list_transform(string_split(f[3], '|'),
                 lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                 lambda x: x <> ''))) AS cats
      FROM k)
"""

PARSE_MOVIE_LINES_SQL = _MOVIE_LINES + """
SELECT file, line_no, movie_id, title, CASE WHEN len(cats) > 0 THEN cats END AS categories
FROM p WHERE n = 3 AND movie_id IS NOT NULL
"""

CATALOGUE_DELIVERY_DIFF_SQL = _MOVIE_LINES + """
, v AS (SELECT file, line_no, movie_id, title, CASE WHEN len(cats) > 0 THEN cats END AS categories
        FROM p WHERE n = 3 AND movie_id IS NOT NULL),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) = 1)
SELECT l.movie_id,
       CASE WHEN m.movie_id IS NULL THEN 'new'
            WHEN l.title IS DISTINCT FROM m.title OR l.categories IS DISTINCT FROM m.categories
            THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN m.movie_id IS NOT NULL THEN l.title IS DISTINCT FROM m.title END AS title_changed,
       CASE WHEN m.movie_id IS NOT NULL THEN l.categories IS DISTINCT FROM m.categories END
         AS categories_changed
FROM l LEFT JOIN movies m ON l.movie_id = m.movie_id
"""
