"""Each query with reference SQL returns exactly the SQL's rows (as a
multiset) on the sf0.01 tables and on the odd tables (nulls, repeats)."""

import pytest

from folio.plans import analytics, clean, feeds, marts, people, periods, quality, reviewing, tables, warehouse
from tests.compare import assert_same, duck

CASES = {
    "clean_authors": (clean.clean_authors, clean.CLEAN_AUTHORS_SQL),
    "clean_reviews": (clean.clean_reviews, clean.CLEAN_REVIEWS_SQL),
    "clean_books": (clean.clean_books, clean.CLEAN_BOOKS_SQL),
    "clean_users": (clean.clean_users, clean.CLEAN_USERS_SQL),
    "upsert_authors": (warehouse.upsert_authors, warehouse.UPSERT_AUTHORS_SQL),
    "upsert_reviews": (warehouse.upsert_reviews, warehouse.UPSERT_REVIEWS_SQL),
    "upsert_books": (warehouse.upsert_books, warehouse.UPSERT_BOOKS_SQL),
    "upsert_users": (warehouse.upsert_users, warehouse.UPSERT_USERS_SQL),
    "upsert_reviews_newer_only": (warehouse.upsert_reviews_newer_only, warehouse.UPSERT_REVIEWS_NEWER_ONLY_SQL),
    "popular_authors_review_count": (marts.popular_authors_review_count, marts.POPULAR_AUTHORS_REVIEW_COUNT_SQL),
    "popular_authors_average_rating": (marts.popular_authors_average_rating, marts.POPULAR_AUTHORS_AVERAGE_RATING_SQL),
    "best_authors": (marts.best_authors, marts.BEST_AUTHORS_SQL),
    "popular_books_review_count": (marts.popular_books_review_count, marts.POPULAR_BOOKS_REVIEW_COUNT_SQL),
    "popular_books_average_rating": (marts.popular_books_average_rating, marts.POPULAR_BOOKS_AVERAGE_RATING_SQL),
    "best_books": (marts.best_books, marts.BEST_BOOKS_SQL),
    "landing_manifest": (feeds.landing_manifest, feeds.LANDING_MANIFEST_SQL),
    "feed_rejects": (feeds.feed_rejects, feeds.FEED_REJECTS_SQL),
    "unparseable_review_dates": (feeds.unparseable_review_dates, feeds.UNPARSEABLE_REVIEW_DATES_SQL),
    "review_version_history": (feeds.review_version_history, feeds.REVIEW_VERSION_HISTORY_SQL),
    "late_feed_rows": (feeds.late_feed_rows, feeds.LATE_FEED_ROWS_SQL),
    "reviews_as_of": (feeds.reviews_as_of, feeds.REVIEWS_AS_OF_SQL),
    "quality_warehouse": (quality.quality_warehouse, quality.QUALITY_WAREHOUSE_SQL),
    "quality_marts": (quality.quality_marts, quality.QUALITY_MARTS_SQL),
    "quality_required_keys": (quality.quality_required_keys, quality.QUALITY_REQUIRED_KEYS_SQL),
    "quality_duplicate_keys": (quality.quality_duplicate_keys, quality.QUALITY_DUPLICATE_KEYS_SQL),
    "quality_column_profile": (quality.quality_column_profile, quality.QUALITY_COLUMN_PROFILE_SQL),
    "quality_review_values": (quality.quality_review_values, quality.QUALITY_REVIEW_VALUES_SQL),
    "author_review_stats": (analytics.author_review_stats, analytics.AUTHOR_REVIEW_STATS_SQL),
    "book_review_stats": (analytics.book_review_stats, analytics.BOOK_REVIEW_STATS_SQL),
    "book_rating_histogram": (analytics.book_rating_histogram, analytics.BOOK_RATING_HISTOGRAM_SQL),
    "monthly_top_authors": (analytics.monthly_top_authors, analytics.MONTHLY_TOP_AUTHORS_SQL),
    "monthly_top_books": (analytics.monthly_top_books, analytics.MONTHLY_TOP_BOOKS_SQL),
    "top_rated_books_min_reviews": (analytics.top_rated_books_min_reviews, analytics.TOP_RATED_BOOKS_MIN_REVIEWS_SQL),
    "publisher_leaderboard": (analytics.publisher_leaderboard, analytics.PUBLISHER_LEADERBOARD_SQL),
    "reviews_per_day": (analytics.reviews_per_day, analytics.REVIEWS_PER_DAY_SQL),
    "book_trend_7d": (analytics.book_trend_7d, analytics.BOOK_TREND_7D_SQL),
    "user_activity": (analytics.user_activity, analytics.USER_ACTIVITY_SQL),
    "spoiler_share_by_book": (analytics.spoiler_share_by_book, analytics.SPOILER_SHARE_BY_BOOK_SQL),
    "author_catalog": (analytics.author_catalog, analytics.AUTHOR_CATALOG_SQL),
    "book_series": (analytics.book_series, analytics.BOOK_SERIES_SQL),
    "author_rating_gap": (analytics.author_rating_gap, analytics.AUTHOR_RATING_GAP_SQL),
    "book_rating_gap": (analytics.book_rating_gap, analytics.BOOK_RATING_GAP_SQL),
    "orphan_reviews": (analytics.orphan_reviews, analytics.ORPHAN_REVIEWS_SQL),
    "author_book_mismatch": (analytics.author_book_mismatch, analytics.AUTHOR_BOOK_MISMATCH_SQL),
    "duplicate_author_names": (analytics.duplicate_author_names, analytics.DUPLICATE_AUTHOR_NAMES_SQL),
    "duplicate_review_texts": (analytics.duplicate_review_texts, analytics.DUPLICATE_REVIEW_TEXTS_SQL),
    "user_location_counts": (analytics.user_location_counts, analytics.USER_LOCATION_COUNTS_SQL),
    "user_profile_history": (analytics.user_profile_history, analytics.USER_PROFILE_HISTORY_SQL),
    "review_top_words": (analytics.review_top_words, analytics.REVIEW_TOP_WORDS_SQL),
    "author_trend_7d": (reviewing.author_trend_7d, reviewing.AUTHOR_TREND_7D_SQL),
    "reader_retention": (reviewing.reader_retention, reviewing.READER_RETENTION_SQL),
    "review_edit_lag": (reviewing.review_edit_lag, reviewing.REVIEW_EDIT_LAG_SQL),
    "book_keywords": (reviewing.book_keywords, reviewing.BOOK_KEYWORDS_SQL),
    "reviews_wide": (tables.reviews_wide, tables.REVIEWS_WIDE_SQL),
    "book_rating_shifts": (periods.book_rating_shifts, periods.BOOK_RATING_SHIFTS_SQL),
    "reviews_with_reader_then": (people.reviews_with_reader_then, people.REVIEWS_WITH_READER_THEN_SQL),
    "similar_author_names": (people.similar_author_names, people.SIMILAR_AUTHOR_NAMES_SQL),
}


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, table_set, name):
    tables_dir = request.getfixturevalue(table_set)
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
