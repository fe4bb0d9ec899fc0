"""Search and facet rules on a hand-made catalogue (made up for the tests)."""

from __future__ import annotations

from marquee.operators import search

SCHEMA = "movie_id bigint, title string, categories array<string>"

ROWS = [
    (1, "Harbor Lights (1994)", ["Comedy", "Drama"]),
    (2, "HARBOR night (2001)", ["Drama"]),
    (3, "Été à Paris (1987)", ["drama"]),
    (4, "Padded (1990)", [" Drama"]),
    (5, None, ["Drama", "Thriller"]),
    (6, "Nothing (1999)", None),
    (7, "Unknown (2003)", ["(no genres listed)"]),
    (8, "Harbor Lights (1994)", ["Drama"]),
]


def _movies(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_category_match_is_exact(spark):
    got = sorted(r["movie_id"] for r in search.search_category(_movies(spark), "Drama").collect())
    assert got == [1, 2, 5, 8]
    assert sorted(r["movie_id"] for r in search.search_any_category(_movies(spark)).collect()) == [1, 2, 3, 4, 5, 7, 8]


def test_facets(spark):
    cats = {r["category"]: r["movie_count"] for r in search.facet_categories(_movies(spark)).collect()}
    assert cats == {"Comedy": 1, "Drama": 4, "drama": 1, " Drama": 1, "Thriller": 1, "(no genres listed)": 1}
    titles = {r["title"]: r["movie_count"] for r in search.facet_title(_movies(spark), "Drama").collect()}
    assert titles == {"Harbor Lights (1994)": 2, "HARBOR night (2001)": 1}


def test_title_terms_fold_case_and_keep_years(spark):
    terms = {r["term"]: r["movie_count"] for r in search.facet_title_terms(_movies(spark), "Drama").collect()}
    assert terms == {"harbor": 3, "lights": 2, "1994": 2, "night": 1, "2001": 1}
    accented = {r["term"] for r in search.facet_title_terms(_movies(spark), "drama").collect()}
    assert accented == {"été", "à", "paris", "1987"}


def test_category_pairs_use_distinct_sorted_names(spark):
    extra = spark.createDataFrame([(9, "Mixed (2000)", ["Drama", "Comedy", "Drama"])], SCHEMA)
    pairs = {(r["category_a"], r["category_b"]): r["n_movies"]
             for r in search.category_pairs(_movies(spark).unionByName(extra)).collect()}
    assert pairs == {("Comedy", "Drama"): 2, ("Drama", "Thriller"): 1}


def test_lookups_by_key(spark):
    from marquee.operators import lookup

    movies = _movies(spark)
    assert [r["movie_id"] for r in lookup.movie_by_id_text(movies, "2").collect()] == [2]
    assert [r["movie_id"] for r in lookup.movie_by_id_text(movies, " 7 ").collect()] == [7]
    assert lookup.movie_by_id_text(movies, "2.0").count() == 0
    assert lookup.movie_by_id_text(movies, "two").count() == 0
    assert sorted(r["movie_id"] for r in lookup.lookup_movies(movies, [3, 3, 99, 1]).collect()) == [1, 3]
    pages, after = [], None
    while True:
        page = [r["movie_id"] for r in lookup.page(movies, "movie_id", after, 3).collect()]
        pages.append(page)
        if len(page) < 3:
            break
        after = page[-1]
    # every movie once, in id order, ending with a short page
    assert pages == [[1, 2, 3], [4, 5, 6], [7, 8]]
