"""Publishing stored ratings as messages and exporting them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StructField, StructType

from marquee.session import new_run_folder
from marquee.sources.messages import write_messages
from marquee.sources.tables import read_table

CSV_SCHEMA = StructType([StructField("user_id", LongType()), StructField("rating", FloatType()),
                         StructField("movie_id", LongType())])


def rating_messages(ratings: DataFrame, topic: str = "ratings") -> DataFrame:
    """Stored ratings as keyed messages in the text form the ingest jobs decode.

    Rows with a null rating or time are rejected first, since joining text
    fields would otherwise shift them. The key ``user_id:movie_id`` sends all
    updates of one rating to the same topic partition.
    """
    complete = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull()
                             & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return complete.select(
        F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string")).alias("key"),
        F.concat_ws("::", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                    F.col("rating").cast("string"), F.col("timestamp").cast("string")).alias("value"),
        F.lit(topic).alias("topic"))


def publish_ratings(spark: SparkSession, data_dir: str, topic: str = "ratings") -> DataFrame:
    """Write the stored ratings to a message folder and return the written messages."""
    path = f"{new_run_folder(spark, 'publish_ratings')}/messages"
    write_messages(rating_messages(read_table(spark, data_dir, "rating_by_movie"), topic), "parquet", path)
    return spark.read.parquet(path)


def export_csv(ratings: DataFrame, path: str) -> None:
    """Write ratings as header-less CSV: user_id, rating, movie_id."""
    ratings.select("user_id", "rating", "movie_id").write.mode("errorifexists").csv(path)


def export_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ratings as CSV and return the files read back."""
    path = f"{new_run_folder(spark, 'export_ratings_csv')}/csv"
    export_csv(read_table(spark, data_dir, "rating_by_movie"), path)
    return spark.read.schema(CSV_SCHEMA).csv(path)


EXPORT_RATINGS_CSV_SQL = "SELECT user_id, rating, movie_id FROM rating_by_movie"
