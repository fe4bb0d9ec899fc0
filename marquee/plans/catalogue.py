"""Catalogue jobs: search, facets, lookups, previews, pages and category tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import category_text
from marquee.operators import lookup, search
from marquee.schemas import MOVIES_BY_CATEGORY
from marquee.session import new_run_folder
from marquee.sources.tables import read_table, write_ordered


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def search_category(spark: SparkSession, data_dir: str, category: str = "Drama") -> DataFrame:
    """Catalogue movies in one category (exact match)."""
    return search.search_category(_movies(spark, data_dir), category)


def search_any_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies with at least one category."""
    return search.search_any_category(_movies(spark, data_dir))


def facet_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per category value."""
    return search.facet_categories(_movies(spark, data_dir))


def facet_title(spark: SparkSession, data_dir: str, category: str = "Drama") -> DataFrame:
    """Movies per whole title among one category's movies."""
    return search.facet_title(_movies(spark, data_dir), category)


def facet_title_terms(spark: SparkSession, data_dir: str, category: str = "Drama") -> DataFrame:
    """Movies per lower-cased title term among one category's movies."""
    return search.facet_title_terms(_movies(spark, data_dir), category)


def category_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per unordered pair of categories."""
    return search.category_pairs(_movies(spark, data_dir))


def movies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of (category, movie_id, title), so that a category's movies lie together."""
    rows = search.by_category(_movies(spark, data_dir)).select(*MOVIES_BY_CATEGORY.columns)
    return write_ordered(rows, f"{new_run_folder(spark, 'movies_by_category')}/movies_by_category", MOVIES_BY_CATEGORY.key)


def movies_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with each movie's categories as one text, for readers without array columns."""
    return _movies(spark, data_dir).select("movie_id", "title", category_text(F.col("categories")).alias("categories"))


def movies_id_above(spark: SparkSession, data_dir: str, threshold: int = 9000) -> DataFrame:
    """Catalogue movies whose id is strictly greater than ``threshold``."""
    return lookup.filter_greater(_movies(spark, data_dir), "movie_id", threshold).select(
        *lookup.MOVIE_COLUMNS)


def count_movies_filtered(spark: SparkSession, data_dir: str, threshold: int = 9000) -> DataFrame:
    """Catalogue size before and after the id filter, in one scan."""
    return lookup.count_filtered(_movies(spark, data_dir), F.col("movie_id") > F.lit(threshold))


def movie_by_id_text(spark: SparkSession, data_dir: str, id_text: str = "51678") -> DataFrame:
    """The movie whose id equals a decimal id given as text."""
    return lookup.movie_by_id_text(_movies(spark, data_dir), id_text)


def lookup_movies(spark: SparkSession, data_dir: str, ids=(1199,)) -> DataFrame:
    """Catalogue movies by primary key."""
    return lookup.lookup_movies(_movies(spark, data_dir), ids)


def preview_movies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` movies in id order."""
    return lookup.preview(_movies(spark, data_dir), n, ["movie_id"]).select(*lookup.MOVIE_COLUMNS)


def page_movies(spark: SparkSession, data_dir: str, after: int | None = None,
                size: int = 20) -> DataFrame:
    """One page of the catalogue after movie id ``after``."""
    return lookup.page(_movies(spark, data_dir), "movie_id", after, size).select(*lookup.MOVIE_COLUMNS)


# Expected-result SQL (DuckDB dialect) stating what each job above returns.

SEARCH_CATEGORY_SQL = """
SELECT movie_id, title, categories FROM movies WHERE list_contains(categories, 'Drama')
"""

SEARCH_ANY_CATEGORY_SQL = """
SELECT movie_id, title, categories FROM movies WHERE len(categories) > 0
"""

FACET_CATEGORIES_SQL = """
SELECT category, count(*) AS movie_count
FROM (SELECT DISTINCT movie_id, unnest(categories) AS category FROM movies)
GROUP BY category
"""

FACET_TITLE_SQL = """
SELECT title, count(*) AS movie_count FROM movies
WHERE list_contains(categories, 'Drama') AND title IS NOT NULL GROUP BY title
"""

FACET_TITLE_TERMS_SQL = """
SELECT term, count(*) AS movie_count FROM (
  SELECT DISTINCT movie_id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'))) AS term
  FROM movies WHERE list_contains(categories, 'Drama') AND title IS NOT NULL
) GROUP BY term
"""

CATEGORY_PAIR_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT movie_id, unnest(categories) AS category FROM movies)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_movies
FROM c a JOIN c b ON a.movie_id = b.movie_id AND a.category < b.category
GROUP BY ALL
"""

MOVIES_BY_CATEGORY_SQL = """
SELECT DISTINCT unnest(categories) AS category, movie_id, title FROM movies
"""

MOVIES_ID_ABOVE_9000_SQL = "SELECT movie_id, title, categories FROM movies WHERE movie_id > 9000"

COUNT_MOVIES_FILTERED_SQL = """
SELECT count(*) AS n_total, count(*) FILTER (WHERE movie_id > 9000) AS n_matching FROM movies
"""

MOVIE_BY_ID_TEXT_SQL = "SELECT movie_id, title, categories FROM movies WHERE movie_id = 51678"

LOOKUP_MOVIES_SQL = "SELECT movie_id, title, categories FROM movies WHERE movie_id IN (1199)"

PREVIEW_MOVIES_SQL = "SELECT movie_id, title, categories FROM movies ORDER BY movie_id LIMIT 20"

PAGE_MOVIES_SQL = "SELECT movie_id, title, categories FROM movies ORDER BY movie_id LIMIT 20"

MOVIES_AS_TEXT_SQL = "SELECT movie_id, title, array_to_string(categories, '|') AS categories FROM movies"
