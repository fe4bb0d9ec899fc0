"""Catalogue search and facet counts.

Category matching is exact (case, spaces and accents matter). Facets count
movies, each movie once per distinct value, and never report zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVIE_COLUMNS = ("movie_id", "title", "categories")

# A title term: a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def search_category(movies: DataFrame, category: str) -> DataFrame:
    """Movies whose category set contains ``category`` exactly."""
    return movies.where(F.array_contains("categories", F.lit(category))).select(*MOVIE_COLUMNS)


def search_any_category(movies: DataFrame) -> DataFrame:
    """Movies with at least one category."""
    return movies.where(F.col("categories").isNotNull() & (F.size("categories") > 0)).select(*MOVIE_COLUMNS)


def by_category(movies: DataFrame) -> DataFrame:
    """One row per (category, movie), for the table keyed by category."""
    return movies.select(F.explode(F.array_distinct("categories")).alias("category"),
                         "movie_id", "title")


def facet_categories(movies: DataFrame) -> DataFrame:
    """Number of movies per category value."""
    return by_category(movies).groupBy("category").agg(F.count("*").alias("movie_count"))


def facet_title(movies: DataFrame, category: str) -> DataFrame:
    """Among the movies of a category, the number of movies per whole title."""
    return (search_category(movies, category).where(F.col("title").isNotNull())
            .groupBy("title").agg(F.count("*").alias("movie_count")))


def title_terms(title) -> F.Column:
    """Distinct lower-cased terms of a title."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(title, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t)))


def facet_title_terms(movies: DataFrame, category: str) -> DataFrame:
    """Among the movies of a category, the number of movies per lower-cased title term."""
    return (search_category(movies, category).where(F.col("title").isNotNull())
            .select(F.explode(title_terms(F.col("title"))).alias("term"))
            .groupBy("term").agg(F.count("*").alias("movie_count")))


def category_pairs(movies: DataFrame) -> DataFrame:
    """Number of movies carrying each unordered pair of distinct categories.

    Pairs are formed inside one movie's own (small) category set, never
    across movies; ``category_a < category_b`` by code point.
    """
    cats = F.array_sort(F.array_distinct("categories"))
    pairs = F.flatten(F.transform(cats, lambda a, i: F.transform(
        F.slice(cats, i + 2, F.greatest(F.size(cats) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    return (movies.where(F.size("categories") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
            .agg(F.count("*").alias("n_movies")))
