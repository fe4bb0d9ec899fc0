"""Jobs over the user profile export (JSON lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import newsletter
from marquee.operators import ratings as rating_ops
from marquee.sources.profiles import parse_profile_lines
from marquee.sources.tables import read_table


def scan_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with their fields; invalid lines kept in ``bad_line``."""
    return parse_profile_lines(read_table(spark, data_dir, "profile_lines"))


def profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every profile row."""
    return scan_profile_json(spark, data_dir).select("name")


def profile_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's name with its age plus one (null stays null)."""
    return scan_profile_json(spark, data_dir).select(
        "name", (F.col("age") + 1).cast("bigint").alias("age_plus_one"))


def profiles_older_than_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose age is strictly greater than 21."""
    return scan_profile_json(spark, data_dir).where(F.col("age") > 21).select("age", "name")


def profile_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per age value; null is one group."""
    return scan_profile_json(spark, data_dir).groupBy("age").agg(F.count("*").alias("count"))


def profile_ratings_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, ratings and mean rating per age decade."""
    return rating_ops.ratings_by_age_group(scan_profile_json(spark, data_dir),
                                           read_table(spark, data_dir, "rating_by_movie"))


def newsletter_picks(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """For each newsletter subscriber, the best-rated movies in their favourite categories that they haven't rated."""
    return newsletter.picks(scan_profile_json(spark, data_dir), read_table(spark, data_dir, "rating_by_movie"),
                            read_table(spark, data_dir, "movies"), k, min_ratings)


# Expected-result SQL (DuckDB dialect).

_PROFILES = """
WITH t AS (
  SELECT line, TRY(json(line)) AS j FROM profile_lines
  WHERE NOT regexp_full_match(line, '[\\x00-\\x20]*')),
p AS (
  SELECT CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(j->>'age' AS BIGINT) END AS age,
         CASE WHEN json_type(j) = 'OBJECT' THEN j->>'name' END AS name,
         CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(j->>'user_id' AS BIGINT) END AS user_id
  FROM t)
"""

PROFILE_NAMES_SQL = _PROFILES + "SELECT name FROM p"

PROFILE_AGE_PLUS_ONE_SQL = _PROFILES + "SELECT name, age + 1 AS age_plus_one FROM p"

PROFILES_OLDER_THAN_21_SQL = _PROFILES + "SELECT age, name FROM p WHERE age > 21"

PROFILE_COUNT_BY_AGE_SQL = _PROFILES + 'SELECT age, count(*) AS "count" FROM p GROUP BY age'

PROFILE_RATINGS_BY_AGE_SQL = _PROFILES + """
, u AS (SELECT user_id, min(age) AS age FROM p
        WHERE user_id IS NOT NULL AND age BETWEEN 1 AND 120
        GROUP BY user_id HAVING min(age) = max(age))
SELECT (u.age // 10 * 10)::BIGINT AS age_group, count(DISTINCT u.user_id) AS n_users,
       count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM u LEFT JOIN rating_by_movie r USING (user_id)
GROUP BY ALL
"""

SCAN_PROFILE_JSON_SQL = """
WITH t AS (
  SELECT line, TRY(json(line)) AS j FROM profile_lines
  WHERE NOT regexp_full_match(line, '[\\x00-\\x20]*')),
o AS (SELECT line, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM t)
SELECT TRY_CAST(j->>'age' AS BIGINT) AS age, j->>'bio' AS bio, j->>'name' AS name,
       CASE WHEN (j->'prefs') IS NULL OR json_type((j->'prefs')) = 'NULL' THEN NULL
            ELSE struct_pack(categories := from_json((j->'prefs'->'categories'), '["VARCHAR"]'),
                             newsletter := ((j->'prefs'->>'newsletter'))::BOOLEAN) END AS prefs,
       TRY_CAST(j->>'user_id' AS BIGINT) AS user_id,
       CASE WHEN j IS NULL THEN line END AS bad_line
FROM o
"""

NEWSLETTER_PICKS_SQL = f"""
WITH p AS ({SCAN_PROFILE_JSON_SQL}),
asked AS (SELECT user_id FROM p WHERE user_id IS NOT NULL GROUP BY user_id
          HAVING bool_or(prefs.newsletter) AND bool_and(prefs.newsletter)),
favourites AS (SELECT DISTINCT user_id, unnest(prefs.categories) AS category FROM p SEMI JOIN asked USING (user_id)),
means AS (SELECT movie_id, avg(rating) AS avg_rating FROM rating_by_movie GROUP BY movie_id HAVING count(rating) >= 50),
listed AS (SELECT DISTINCT movie_id, title, unnest(categories) AS category FROM movies),
offered AS (SELECT DISTINCT f.user_id, l.movie_id, l.title, m.avg_rating
            FROM favourites f JOIN listed l USING (category) JOIN means m ON m.movie_id = l.movie_id
            WHERE NOT EXISTS (SELECT 1 FROM rating_by_movie r WHERE r.user_id = f.user_id AND r.movie_id = l.movie_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id)::INT AS rank,
       movie_id, title, avg_rating
FROM offered QUALIFY rank <= 10
"""
