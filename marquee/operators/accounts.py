"""What accounts do and what is held about them: automated raters, returning users, records for an access request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.text import parse_long, trim_blank
from marquee.operators.joins import broadcast_if_small
from marquee.operators.logs import distinct_positions
from marquee.schemas import ACCOUNT_RECORDS, PROFILE
from marquee.sources.profiles import parse_profile_lines

#: Stored times from here up are milliseconds, smaller ones seconds.
FIRST_MILLISECONDS = 100_000_000_000
#: The last millisecond of the year 9999.
LAST_MILLISECOND = 253_402_300_799_999


def automated_accounts(decoded: DataFrame, max_per_minute: int = 10) -> DataFrame:
    """Users with more than ``max_per_minute`` messages whose first and last arrived less than 60 s apart.

    Such a span touches at most two minutes of the clock. Each message is
    compared with those of its own minute and the one before or after, so that a
    user with a large share of the log is spread over as many groups as minutes.
    """
    minute = F.floor(F.unix_seconds("arrival") / 60)
    placed = distinct_positions(decoded).select(
        "user_id", F.unix_micros("arrival").alias("at"), F.explode(F.array(minute - 1, minute)).alias("minute"))
    earlier = F.lag("at", max_per_minute).over(Window.partitionBy("user_id", "minute").orderBy("at"))
    return (placed.withColumn("earlier", earlier).where(F.col("at") - F.col("earlier") < 60_000_000)
            .select("user_id").distinct())


def rating_impact(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each movie that one of ``accounts`` rated: its mean rating with and without them."""
    marked = broadcast_if_small(accounts.select("user_id", F.lit(True).alias("listed")))
    rows = ratings.where(F.col("rating").isNotNull()).join(marked, "user_id", "left")
    listed = F.col("listed").isNotNull()
    return (rows.groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"), F.count_if(listed).alias("n_automated"),
                 F.avg("rating").alias("avg_rating"), F.avg(F.when(~listed, F.col("rating"))).alias("avg_without"))
            .where("n_automated > 0"))


def retention_by_month(ratings: DataFrame) -> DataFrame:
    """Users by the month of their first rating, and how many of them rated in each month from then on.

    Ratings without a time between 1970 and 9999 are left out. A user's ratings
    are reduced to months before they are shuffled.
    """
    time = F.col("timestamp")
    millis = (F.when(time.between(FIRST_MILLISECONDS, LAST_MILLISECOND), time)
              .when(time.between(0, FIRST_MILLISECONDS - 1), time * 1000))
    # The day comes from the number, so the session's time zone plays no part.
    month = F.trunc(F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int")), "month")
    active = (ratings.select("user_id", month.alias("month")).where("month is not null")
              .groupBy("user_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    counts = active.groupBy("cohort_month", "month").agg(F.count("*").alias("n_users"))
    # Everyone rated in their first month, so no month of a cohort has more users.
    size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "n_users",
        size.alias("cohort_size"), (F.col("n_users") / size).alias("share"))


def leading_id(text: Column) -> Column:
    """The integer before the first colon, also of a line or message that can't be loaded."""
    return parse_long(trim_blank(F.substring_index(text, ":", 1)))


def account_records(user_ids: Sequence[int], rating_lines: DataFrame, messages: DataFrame, ratings: DataFrame,
                    profile_lines: DataFrame) -> DataFrame:
    """Every record held about the given users, copies of a record once.

    Only the users' own rows are shuffled, to find the copies.
    """
    wanted = F.col("user_id").isin([int(u) for u in set(user_ids)])
    found = {
        "rating_lines": rating_lines.withColumn("user_id", leading_id(F.col("line"))).withColumn("record", F.col("line")),
        "rating_messages": (messages.withColumn("user_id", leading_id(F.col("value"))).withColumn("record", F.col("value"))
                            .withColumnRenamed("timestamp", "arrival")),
        "rating_by_movie": ratings,
        "profile_lines": parse_profile_lines(profile_lines, StructType([PROFILE["user_id"]]), raw_col="record"),
    }
    records = None
    for source, rows in found.items():
        own = rows.where(wanted).distinct().withColumn("source", F.lit(source))
        part = own.select(*[(F.col(f.name) if f.name in own.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in ACCOUNT_RECORDS])
        records = part if records is None else records.unionByName(part)
    return records
