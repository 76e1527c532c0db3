"""Each report query against its SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck
from tidemark.plans import community, dashboard, feed, insights, posts, score_store, scoring, upkeep

CASES = [
    (score_store.clean_report, score_store.CLEAN_REPORT_SQL),
    (score_store.dedup_scores_by_post, score_store.FIRST_RUN_PER_POST_SQL),
    (score_store.latest_scores_per_post, score_store.LATEST_RUN_PER_POST_SQL),
    (score_store.export_clean_scores_csv, score_store.EXPORT_CLEAN_SCORES_CSV_SQL),
    (score_store.bucketize_report, score_store.BUCKETIZE_REPORT_SQL),
    (score_store.bucketize_report_15min, score_store.BUCKETIZE_REPORT_15MIN_SQL),
    (score_store.bucket_mean_count, score_store.BUCKET_MEAN_COUNT_SQL),
    (score_store.bucket_spine, score_store.BUCKET_SPINE_SQL),
    (score_store.gap_hours, score_store.GAP_HOURS_SQL),
    (score_store.clean_and_bucketize, score_store.CLEAN_AND_BUCKETIZE_SQL),
    (score_store.validate_score_rows, score_store.VALIDATE_SCORE_ROWS_SQL),
    (score_store.run_drift, score_store.RUN_DRIFT_SQL),
    (score_store.compact_score_store, score_store.COMPACT_SCORE_STORE_SQL),
    (dashboard.label_emotions, dashboard.LABEL_EMOTIONS_SQL),
    (dashboard.score_time_bounds, dashboard.SCORE_TIME_BOUNDS_SQL),
    (dashboard.filter_score_window, dashboard.FILTER_SCORE_WINDOW_SQL),
    (dashboard.daily_trend, dashboard.DAILY_TREND_SQL),
    (dashboard.emotion_distribution, dashboard.EMOTION_DISTRIBUTION_SQL),
    (dashboard.hourly_heatmap, dashboard.HOURLY_HEATMAP_SQL),
    (dashboard.emotion_model_profile, dashboard.EMOTION_MODEL_PROFILE_SQL),
    (dashboard.emotion_profile_long, dashboard.EMOTION_PROFILE_LONG_SQL),
    (dashboard.model_pair_correlation, dashboard.MODEL_PAIR_CORRELATION_SQL),
    (dashboard.model_pair_bins, dashboard.MODEL_PAIR_BINS_SQL),
    (dashboard.top_positive, dashboard.TOP_POSITIVE_SQL),
    (dashboard.top_negative, dashboard.TOP_NEGATIVE_SQL),
    (posts.collect_posts, posts.COLLECT_POSTS_SQL),
    (posts.collection_summary, posts.COLLECTION_SUMMARY_SQL),
    (posts.scanned_time_bounds, posts.SCANNED_TIME_BOUNDS_SQL),
    (posts.normalize_posts, posts.NORMALIZE_POSTS_SQL),
    (posts.post_text, posts.POST_TEXT_SQL),
    (posts.filter_community, posts.FILTER_COMMUNITY_SQL),
    (posts.search_posts, posts.SEARCH_POSTS_SQL),
    (posts.filter_post_window, posts.FILTER_POST_WINDOW_SQL),
    (posts.newest_posts, posts.NEWEST_POSTS_SQL),
    (posts.posts_csv_round_trip, posts.POSTS_CSV_ROUND_TRIP_SQL),
    (feed.ingest_feed_lines, feed.INGEST_FEED_LINES_SQL),
    (feed.reject_malformed_lines, feed.REJECT_MALFORMED_LINES_SQL),
    (feed.upsert_posts, feed.UPSERT_POSTS_SQL),
    (community.community_hourly_sentiment, community.COMMUNITY_HOURLY_SENTIMENT_SQL),
    (community.community_daily_emotions, community.COMMUNITY_DAILY_EMOTIONS_SQL),
    (community.flair_tag_sentiment, community.FLAIR_TAG_SENTIMENT_SQL),
    (community.engagement_by_emotion, community.ENGAGEMENT_BY_EMOTION_SQL),
    (community.search_term_daily_trend, community.SEARCH_TERM_DAILY_TREND_SQL),
    (community.author_sentiment, community.AUTHOR_SENTIMENT_SQL),
    (community.community_model_agreement, community.COMMUNITY_MODEL_AGREEMENT_SQL),
    (insights.sentiment_spikes, insights.SENTIMENT_SPIKES_SQL),
    (insights.model_label_accuracy, insights.MODEL_LABEL_ACCURACY_SQL),
    (insights.word_sentiment, insights.WORD_SENTIMENT_SQL),
    (insights.explain_missing_posts, insights.EXPLAIN_MISSING_POSTS_SQL),
    (upkeep.purge_deleted_authors, upkeep.PURGE_DELETED_AUTHORS_SQL),
    (scoring.polarity_subjectivity, scoring.POLARITY_SUBJECTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_its_sql(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    problem = diff(query(spark, data_dir), duck(data_dir), sql)
    assert problem is None, problem
