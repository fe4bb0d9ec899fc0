"""Every job with expected-result SQL returns exactly the rows and columns the SQL states."""

from __future__ import annotations

import os

import pytest

from marquee.plans import (
    accounts, catalogue, corrections, deliveries, derived, exports, loads, messages, modeling, profiles, ratings, streams,
)
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows

CASES = {
    "movie_rating_summary": (ratings.movie_rating_summary, ratings.MOVIE_RATING_SUMMARY_SQL),
    "movie_rating_summary_table": (ratings.movie_rating_summary_table, ratings.MOVIE_RATING_SUMMARY_SQL),
    "scan_rating_table": (ratings.scan_rating_table, ratings.SCAN_RATING_TABLE_SQL),
    "rating_avg_max_per_movie": (ratings.rating_avg_max_per_movie, ratings.RATING_AVG_MAX_PER_MOVIE_SQL),
    "movies_with_ratings": (ratings.movies_with_ratings, ratings.MOVIES_WITH_RATINGS_SQL),
    "ratings_by_user": (ratings.ratings_by_user, ratings.RATINGS_BY_USER_SQL),
    "movies_list_ratings": (ratings.movies_list_ratings, ratings.MOVIES_LIST_RATINGS_SQL),
    "lookup_movie_ratings": (ratings.lookup_movie_ratings, ratings.LOOKUP_MOVIE_RATINGS_SQL),
    "lookup_movie_details": (ratings.lookup_movie_details, ratings.LOOKUP_MOVIE_DETAILS_SQL),
    "user_ratings_lookup": (ratings.user_ratings_lookup, ratings.USER_RATINGS_LOOKUP_SQL),
    "category_rating_summary": (ratings.category_rating_summary, ratings.CATEGORY_RATING_SUMMARY_SQL),
    "user_rating_summary": (ratings.user_rating_summary, ratings.USER_RATING_SUMMARY_SQL),
    "movie_rating_histogram": (ratings.movie_rating_histogram, ratings.MOVIE_RATING_HISTOGRAM_SQL),
    "top_rated_movies": (ratings.top_rated_movies, ratings.TOP_RATED_MOVIES_SQL),
    "most_rated_movies": (ratings.most_rated_movies, ratings.MOST_RATED_MOVIES_SQL),
    "unmatched_ratings": (ratings.unmatched_ratings, ratings.UNMATCHED_RATINGS_SQL),
    "unrated_movies": (ratings.unrated_movies, ratings.UNRATED_MOVIES_SQL),
    "search_category": (catalogue.search_category, catalogue.SEARCH_CATEGORY_SQL),
    "search_any_category": (catalogue.search_any_category, catalogue.SEARCH_ANY_CATEGORY_SQL),
    "facet_categories": (catalogue.facet_categories, catalogue.FACET_CATEGORIES_SQL),
    "facet_title": (catalogue.facet_title, catalogue.FACET_TITLE_SQL),
    "facet_title_terms": (catalogue.facet_title_terms, catalogue.FACET_TITLE_TERMS_SQL),
    "category_pair_counts": (catalogue.category_pair_counts, catalogue.CATEGORY_PAIR_COUNTS_SQL),
    "movies_as_text": (catalogue.movies_as_text, catalogue.MOVIES_AS_TEXT_SQL),
    "movies_by_category": (catalogue.movies_by_category, catalogue.MOVIES_BY_CATEGORY_SQL),
    "movies_id_above_9000": (catalogue.movies_id_above, catalogue.MOVIES_ID_ABOVE_9000_SQL),
    "count_movies_filtered": (catalogue.count_movies_filtered, catalogue.COUNT_MOVIES_FILTERED_SQL),
    "movie_by_id_text": (catalogue.movie_by_id_text, catalogue.MOVIE_BY_ID_TEXT_SQL),
    "lookup_movies": (catalogue.lookup_movies, catalogue.LOOKUP_MOVIES_SQL),
    "preview_movies": (catalogue.preview_movies, catalogue.PREVIEW_MOVIES_SQL),
    "page_movies": (catalogue.page_movies, catalogue.PAGE_MOVIES_SQL),
    "parse_rating_lines": (deliveries.parse_rating_lines, deliveries.PARSE_RATING_LINES_SQL),
    "quarantine_bad_rating_lines": (deliveries.quarantine_bad_rating_lines,
                                    deliveries.QUARANTINE_BAD_RATING_LINES_SQL),
    "parse_movie_lines": (deliveries.parse_movie_lines, deliveries.PARSE_MOVIE_LINES_SQL),
    "catalogue_delivery_diff": (deliveries.catalogue_delivery_diff, deliveries.CATALOGUE_DELIVERY_DIFF_SQL),
    "bulk_load_ratings": (loads.bulk_load_ratings, loads.BULK_LOAD_RATINGS_SQL),
    "bulk_load_ratings_strict": (loads.bulk_load_ratings_strict, loads.BULK_LOAD_RATINGS_STRICT_SQL),
    "bulk_load_movies": (loads.bulk_load_movies, loads.BULK_LOAD_MOVIES_SQL),
    "full_rating_store_refresh": (loads.full_rating_store_refresh, loads.FULL_RATING_STORE_REFRESH_SQL),
    "nightly_summary_refresh": (loads.nightly_summary_refresh, loads.NIGHTLY_SUMMARY_REFRESH_SQL),
    "summary_refresh_partial_columns": (loads.summary_refresh_partial_columns,
        loads.SUMMARY_REFRESH_PARTIAL_COLUMNS_SQL),
    "rating_store_audit": (loads.rating_store_audit, loads.RATING_STORE_AUDIT_SQL),
    "decode_messages": (messages.decode_messages, messages.DECODE_MESSAGES_SQL),
    "quarantine_bad_messages": (messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    "message_duplicate_report": (messages.message_duplicate_report, messages.MESSAGE_DUPLICATE_REPORT_SQL),
    "late_arrival_report": (messages.late_arrival_report, messages.LATE_ARRIVAL_REPORT_SQL),
    "rating_change_history": (messages.rating_change_history, messages.RATING_CHANGE_HISTORY_SQL),
    "rating_mean_stamped": (messages.rating_mean_stamped, messages.RATING_MEAN_STAMPED_SQL),
    "scan_profile_json": (profiles.scan_profile_json, profiles.SCAN_PROFILE_JSON_SQL),
    "profile_names": (profiles.profile_names, profiles.PROFILE_NAMES_SQL),
    "profile_age_plus_one": (profiles.profile_age_plus_one, profiles.PROFILE_AGE_PLUS_ONE_SQL),
    "profiles_older_than_21": (profiles.profiles_older_than_21, profiles.PROFILES_OLDER_THAN_21_SQL),
    "profile_count_by_age": (profiles.profile_count_by_age, profiles.PROFILE_COUNT_BY_AGE_SQL),
    "profile_ratings_by_age": (profiles.profile_ratings_by_age, profiles.PROFILE_RATINGS_BY_AGE_SQL),
    "export_ratings_csv": (exports.export_ratings_csv, exports.EXPORT_RATINGS_CSV_SQL),
    "similar_movies": (modeling.similar_movies, modeling.SIMILAR_MOVIES_SQL),
}

DERIVED_CASES = {
    "automated_rating_impact": (accounts.automated_rating_impact, accounts.AUTOMATED_RATING_IMPACT_SQL),
    "user_retention_by_month": (accounts.user_retention_by_month, accounts.USER_RETENTION_BY_MONTH_SQL),
    "export_account_data": (accounts.export_account_data, accounts.EXPORT_ACCOUNT_DATA_SQL),
    "roll_back_replay": (corrections.roll_back_replay, corrections.ROLL_BACK_REPLAY_SQL),
    "recover_rejected_messages": (corrections.recover_rejected_messages, corrections.RECOVER_REJECTED_MESSAGES_SQL),
    "merge_duplicate_movies": (corrections.merge_duplicate_movies, corrections.MERGE_DUPLICATE_MOVIES_SQL),
    "erase_user_ratings": (derived.erase_user_ratings, derived.ERASE_USER_RATINGS_SQL),
    "rebuild_derived_tables": (derived.rebuild_derived_tables, derived.REBUILD_DERIVED_TABLES_SQL),
    "newsletter_picks": (profiles.newsletter_picks, profiles.NEWSLETTER_PICKS_SQL),
    "load_rating_folder": (loads.load_rating_folder, loads.BULK_LOAD_RATINGS_SQL),
    "load_movie_folder": (loads.load_movie_folder, loads.BULK_LOAD_MOVIES_SQL),
    "run_rating_ingest": (streams.run_rating_ingest, streams.RUN_RATING_INGEST_SQL),
    "stream_user_sessions": (streams.stream_user_sessions, streams.STREAM_USER_SESSIONS_SQL),
}

STREAM_CASES = {
    "stream_read_messages": (streams.stream_read_messages, streams.STREAM_READ_MESSAGES_SQL),
    "stream_ingest_ratings": (streams.stream_ingest_ratings, streams.STREAM_INGEST_RATINGS_SQL),
    "stream_ingest_restartable": (streams.stream_ingest_restartable, streams.STREAM_INGEST_RESTARTABLE_SQL),
    "stream_ingest_enriched": (streams.stream_ingest_enriched, streams.STREAM_INGEST_ENRICHED_SQL),
    "stream_unmatched_ratings": (streams.stream_unmatched_ratings, streams.STREAM_UNMATCHED_RATINGS_SQL),
    "stream_movie_summary_upkeep": (streams.stream_movie_summary_upkeep, streams.STREAM_MOVIE_SUMMARY_UPKEEP_SQL),
    "stream_sliding_average": (streams.stream_sliding_average, streams.STREAM_SLIDING_AVERAGE_SQL),
    "stream_window_counts": (streams.stream_window_counts, streams.STREAM_WINDOW_COUNTS_SQL),
    "stream_tumbling_average": (streams.stream_tumbling_average, streams.STREAM_TUMBLING_AVERAGE_SQL),
    "stream_sliding_average_event_time": (streams.stream_sliding_average_event_time,
                                          streams.STREAM_SLIDING_AVERAGE_EVENT_TIME_SQL),
    "stream_category_sliding_average": (streams.stream_category_sliding_average,
                                        streams.STREAM_CATEGORY_SLIDING_AVERAGE_SQL),
    "stream_top_movies_per_minute": (streams.stream_top_movies_per_minute,
                                     streams.STREAM_TOP_MOVIES_PER_MINUTE_SQL),
    "stream_topic_minute_counts": (streams.stream_topic_minute_counts, streams.STREAM_TOPIC_MINUTE_COUNTS_SQL),
    "stream_distinct_messages": (streams.stream_distinct_messages, streams.STREAM_DISTINCT_MESSAGES_SQL),
    "archive_decoded_messages": (streams.archive_decoded_messages, streams.ARCHIVE_DECODED_MESSAGES_SQL),
}


def _check(spark, data_dir, fn, sql):
    df = fn(spark, data_dir)
    expected, columns = sql_rows(duck(data_dir), sql)
    assert list(df.columns) == columns
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    fn, sql = CASES[name]
    _check(spark, small_dir, fn, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DERIVED_CASES))
def test_derived_table_matches_sql(spark, data_root, name, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip("no such tables")
    fn, sql = DERIVED_CASES[name]
    _check(spark, os.path.join(data_root, folder), fn, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_sql(spark, small_dir, name):
    fn, sql = STREAM_CASES[name]
    _check(spark, small_dir, fn, sql)


@pytest.mark.parametrize("name", ["bulk_load_ratings", "bulk_load_movies", "decode_messages", "scan_profile_json",
                                  "quarantine_bad_messages", "profile_count_by_age", "movies_list_ratings",
                                  "message_duplicate_report", "category_rating_summary"])
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    fn, sql = CASES[name]
    _check(spark, odd, fn, sql)
