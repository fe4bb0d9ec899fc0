"""Key lookups, previews, pages and filtered counts over stored tables.

All of these are declarative filters, so Spark pushes the key predicate into
the Parquet scan (``PushedFilters``) and, on a keyed table, prunes buckets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import parse_long, trim_blank

MOVIE_COLUMNS = ("movie_id", "title", "categories")


def lookup_movies(movies: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Catalogue movies whose id is in ``ids`` (an id listed twice gives one row)."""
    wanted = sorted({int(i) for i in ids})
    if not wanted:
        return movies.select(*MOVIE_COLUMNS).limit(0)
    return movies.where(F.col("movie_id").isin(wanted)).select(*MOVIE_COLUMNS)


def movie_by_id_text(movies: DataFrame, id_text: str) -> DataFrame:
    """The movie whose id equals ``id_text`` read as a decimal integer."""
    wanted = parse_long(trim_blank(F.lit(id_text)))
    return movies.where(F.col("movie_id") == wanted).select(*MOVIE_COLUMNS)


def filter_greater(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``threshold`` (nulls excluded)."""
    return df.where(F.col(column) > F.lit(threshold))


def count_filtered(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: the number of rows and the number matching ``predicate``, in one scan."""
    return df.agg(F.count("*").alias("n_total"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_matching"))


def preview(df: DataFrame, n: int, order_by: Iterable[str]) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def page(df: DataFrame, key: str, after, size: int = 20) -> DataFrame:
    """The ``size`` rows following key ``after`` (the first page when ``after`` is None)."""
    if after is not None:
        df = df.where(F.col(key) > F.lit(after))
    return df.orderBy(key).limit(size)
