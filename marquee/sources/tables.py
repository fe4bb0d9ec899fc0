"""Reading the stored tables and the delivery tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Stored tables are read with their declared schema, so a filter on a key
column is pushed into the Parquet scan and only the selected columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

DECLARED = {
    "movies": schemas.MOVIES.schema,
    "rating_by_movie": schemas.RATING_BY_MOVIE.schema,
    "rating_messages": schemas.MESSAGES,
    "rating_lines": schemas.TEXT_LINES,
    "movie_lines": schemas.TEXT_LINES,
    "profile_lines": schemas.PROFILE_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_ordered(df: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
    """Write a new table in the order of its key and return it.

    Rows are dealt out by ranges of the whole key, as many as the data need.
    Rows with one leading value lie together in one or two files, so a lookup
    skips the others by their statistics; only a very frequent value spans more.
    """
    df.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a table of the folder; known tables get their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))
