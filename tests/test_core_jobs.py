"""The core catalogue jobs against their reference SQL, on a regular and an odd data folder."""

import pytest

from storelens.plans import core, core_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "app_sentiment": core_sql.APP_SENTIMENT_SQL,
    "clean_apps": core_sql.CLEAN_APPS_SQL,
    "complete_listings": core_sql.COMPLETE_LISTINGS_SQL,
    "non_void_reviews": core_sql.NON_VOID_REVIEWS_SQL,
    "reviewed_app_sentiment": core_sql.REVIEWED_APP_SENTIMENT_SQL,
    "best_apps": core_sql.BEST_APPS_SQL,
    "apps_with_sentiment": core_sql.APPS_WITH_SENTIMENT_SQL,
    "genre_metrics": core_sql.GENRE_METRICS_SQL,
    "app_genre_rows": core_sql.APP_GENRE_ROWS_SQL,
    "genre_app_sentiment_matches": core_sql.GENRE_APP_SENTIMENT_MATCHES_SQL,
    "category_metrics": core_sql.CATEGORY_METRICS_SQL,
    "genre_distinct_app_metrics": core_sql.GENRE_DISTINCT_APP_METRICS_SQL,
    "review_coverage_by_genre": core_sql.REVIEW_COVERAGE_BY_GENRE_SQL,
    "rating_sentiment_correlation_by_genre": core_sql.RATING_SENTIMENT_CORRELATION_BY_GENRE_SQL,
    "rating_sentiment_disagreement": core_sql.RATING_SENTIMENT_DISAGREEMENT_SQL,
    "app_profile": core_sql.APP_PROFILE_SQL,
    "listing_size_values": core_sql.LISTING_SIZE_VALUES_SQL,
    "listing_update_dates": core_sql.LISTING_UPDATE_DATES_SQL,
    "listing_prices_eur": core_sql.LISTING_PRICES_EUR_SQL,
    "listing_numeric_fields": core_sql.LISTING_NUMERIC_FIELDS_SQL,
    "listing_multivalue_fields": core_sql.LISTING_MULTIVALUE_FIELDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(core, name)(spark, d), duck(d), CASES[name])
