"""Jobs about accounts: automated raters, returning users and requests for access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import accounts, parsing
from marquee.plans.streams import STREAM_INGEST_RATINGS_SQL, stream_ingest_ratings
from marquee.plans.messages import _DECODE
from marquee.schemas import ACCOUNT_RECORDS
from marquee.session import new_run_folder
from marquee.sources.tables import read_table


def automated_rating_impact(spark: SparkSession, data_dir: str, max_per_minute: int = 10) -> DataFrame:
    """List accounts that rate faster than a person can, and report how far they shift each movie's mean."""
    path = f"{new_run_folder(spark, 'automated_rating_impact')}/automated_accounts"
    live = read_table(spark, data_dir, "rating_messages").where(F.col("topic") == "ratings")
    accounts.automated_accounts(parsing.decode_messages(live), max_per_minute).write.parquet(path)
    return accounts.rating_impact(stream_ingest_ratings(spark, data_dir), spark.read.parquet(path))


def user_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began to rate in a month, how many rated again in each later month."""
    return accounts.retention_by_month(read_table(spark, data_dir, "rating_by_movie"))


def export_account_data(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (7, 15000001)) -> DataFrame:
    """Write all records about the given accounts, each account's in a folder of its own, and return them."""
    path = f"{new_run_folder(spark, 'export_account_data')}/accounts"
    tables = (read_table(spark, data_dir, t) for t in ("rating_lines", "rating_messages", "rating_by_movie", "profile_lines"))
    accounts.account_records(user_ids, *tables).write.partitionBy("user_id").parquet(path)
    return spark.read.schema(ACCOUNT_RECORDS).parquet(path).select(*ACCOUNT_RECORDS.names)


# Expected-result SQL (DuckDB dialect).

AUTOMATED_RATING_IMPACT_SQL = f"""
WITH stored AS ({STREAM_INGEST_RATINGS_SQL}),
live AS ({_DECODE} SELECT DISTINCT partition, "offset", arrival, user_id FROM d WHERE topic = 'ratings'),
automated AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id, epoch_us(arrival) - epoch_us(lag(arrival, 10) OVER (PARTITION BY user_id ORDER BY arrival)) AS span
    FROM live) WHERE span < 60000000)
SELECT movie_id, count(*) AS n_ratings, count(a.user_id) AS n_automated, avg(rating) AS avg_rating,
       avg(rating) FILTER (WHERE a.user_id IS NULL) AS avg_without
FROM stored s LEFT JOIN automated a ON a.user_id = s.user_id
WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(a.user_id) > 0
"""

USER_RETENTION_BY_MONTH_SQL = """
WITH t AS (SELECT user_id, CASE WHEN timestamp >= 100000000000 THEN timestamp WHEN timestamp >= 0 THEN timestamp * 1000 END AS ms
           FROM rating_by_movie),
m AS (SELECT DISTINCT user_id, date_trunc('month', epoch_ms(CASE WHEN ms <= 253402300799999 THEN ms END))::DATE AS month FROM t),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m WHERE month IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, count(*) AS n_users, cohort_size,
       count(*) / cohort_size AS share
FROM c JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

_LEADING_ID = r"""TRY_CAST(regexp_extract({0}, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*(:|$)', 1) AS BIGINT)"""

EXPORT_ACCOUNT_DATA_SQL = f"""
WITH lines AS (SELECT DISTINCT *, {_LEADING_ID.format("line")} AS user_id FROM rating_lines),
sent AS (SELECT DISTINCT *, {_LEADING_ID.format("value")} AS user_id FROM rating_messages),
profiles AS (SELECT DISTINCT line, TRY(json(line)) AS j FROM profile_lines),
found AS (
  SELECT user_id, 'rating_lines' AS source, line AS record, file, line_no, NULL AS topic, NULL AS partition,
         NULL AS "offset", NULL AS movie_id, NULL AS rating, NULL AS "timestamp" FROM lines
  UNION ALL SELECT user_id, 'rating_messages', value, NULL, NULL, topic, partition, "offset", NULL, NULL, NULL FROM sent
  UNION ALL SELECT user_id, 'rating_by_movie', NULL, NULL, NULL, NULL, NULL, NULL, movie_id, rating, timestamp
  FROM (SELECT DISTINCT * FROM rating_by_movie)
  UNION ALL SELECT TRY_CAST(j->>'user_id' AS BIGINT), 'profile_lines', line, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM profiles WHERE json_type(j) = 'OBJECT')
SELECT * FROM found WHERE user_id IN (7, 15000001)
"""
