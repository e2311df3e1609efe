"""Check that each deterministic query returns the same rows as its reference SQL in DuckDB."""

import pytest

from tests.comparison import assert_same_table, run_sql
from tonewatch.plans import (
    averages,
    averages_sql,
    corpus,
    corpus_sql,
    dashboard,
    dashboard_sql,
    insights,
    insights_sql,
    messages,
    messages_sql,
    models,
    models_sql,
    moderation,
    moderation_sql,
    scoring,
    scoring_sql,
    store,
    store_sql,
)

REFERENCE_SQL = {
    messages.topic_replay_job: messages_sql.REPLAYED_TOPIC,
    messages.parse_comment_messages: messages_sql.TYPED_COMMENTS,
    messages.parse_submission_messages: messages_sql.TYPED_SUBMISSIONS,
    messages.quarantine_bad_messages: messages_sql.QUARANTINED_MESSAGES,
    messages.legacy_event_time: messages_sql.COARSE_EVENT_TIMES,
    scoring.clean_stream_text: scoring_sql.CLEAN_BODIES,
    scoring.sentiment_compound: scoring_sql.COMPOUND_SCORES,
    scoring.polarity_subjectivity: scoring_sql.POLARITY_AND_SUBJECTIVITY,
    scoring.classifier_verdicts: scoring_sql.MESSAGE_VERDICTS,
    scoring.submission_comment_scores: scoring_sql.DISCUSSION_SCORES,
    scoring.legacy_negative_rate: scoring_sql.CONCATENATED_VS_PER_COMMENT_RATES,
    scoring.join_and_split_comments: scoring_sql.PACKED_AND_UNPACKED_COMMENTS,
    scoring.strip_emoji: scoring_sql.BODIES_WITHOUT_EMOJI,
    scoring.preprocess_titles: scoring_sql.LIGHTLY_CLEANED_TITLES,
    moderation.comment_moderation_job: moderation_sql.COMMENTS_TABLE,
    moderation.submission_moderation_job: moderation_sql.SUBMISSIONS_TABLE,
    moderation.alert_report_job: moderation_sql.REPORT_LINES,
    moderation.union_alert_topics: moderation_sql.TYPED_ALERTS,
    moderation.stream_alert_digest: moderation_sql.ALERT_DIGESTS,
    moderation.stream_reply_matching: moderation_sql.TIMELY_VERDICTS,
    moderation.live_discussion_job: moderation_sql.LIVE_DISCUSSIONS,
    moderation.source_to_report: moderation_sql.SHEETS_FROM_FETCHED_POSTS,
    averages.community_sentiment_avg: averages_sql.COMMUNITY_MEANS,
    averages.community_average_job: averages_sql.LATEST_RUNNING_MEANS,
    averages.running_average_history: averages_sql.RUNNING_MEANS_BY_PERIOD,
    averages.comments_to_dashboard: averages_sql.RUNNING_MEAN_PANELS,
    averages.stream_window_averages: averages_sql.CLOSED_WINDOW_MEANS,
    averages.stream_event_time_averages: averages_sql.HOURLY_MEANS,
    averages.stream_trailing_negative_share: averages_sql.TRAILING_NEGATIVE_SHARES,
    store.create_and_load_store: store_sql.STORE_INVENTORY,
    store.newest_averages: store_sql.LATEST_SNAPSHOTS,
    store.lookup_by_uuid: store_sql.SNAPSHOTS_BY_UUID,
    dashboard.dashboard_panels_job: dashboard_sql.PANEL_POINTS,
    dashboard.dashboard_legend_means: dashboard_sql.LEGEND_MEANS,
    dashboard.dashboard_wide_series: dashboard_sql.WIDE_COMPOUND_SERIES,
    dashboard.threshold_status: dashboard_sql.COLOUR_CHANGES,
    dashboard.negative_mood_episodes: dashboard_sql.NEGATIVE_EPISODES,
    insights.late_comment_audit: insights_sql.LATENESS_BY_TOPIC,
    insights.community_daily_summary: insights_sql.DAILY_SUMMARY,
    insights.top_toxic_authors: insights_sql.MOST_TOXIC_AUTHORS,
    insights.scorer_agreement: insights_sql.AGREEMENT_CROSSTAB,
    insights.outdated_alerts: insights_sql.SUPERSEDED_ALERTS,
    insights.toxicity_service_health: insights_sql.HOURLY_SERVICE_HEALTH,
    insights.title_versus_comments: insights_sql.TITLE_VS_DISCUSSION_SENTIMENT,
    insights.reply_thread_depths: insights_sql.THREAD_POSITIONS,
    insights.reply_tree_negativity: insights_sql.SUBTREE_NEGATIVITY,
    corpus.corpus_column_profile: corpus_sql.COLUMN_PROFILE,
    corpus.clean_training_text: corpus_sql.CLEAN_TEXTS,
    corpus.remove_stop_words: corpus_sql.TEXTS_WITHOUT_STOP_WORDS,
    corpus.toxicity_label_counts: corpus_sql.LABEL_BALANCE,
    corpus.sentiment_class_counts: corpus_sql.CLASS_BALANCE,
    corpus.corpus_word_counts: corpus_sql.WORD_COUNTS,
    corpus.corpus_top_words: corpus_sql.TOP_WORDS,
    corpus.word_cloud_weights: corpus_sql.CLOUD_WORDS,
    corpus.length_histogram: corpus_sql.LENGTH_HISTOGRAM,
    corpus.short_length_histogram: corpus_sql.SHORT_LENGTH_HISTOGRAM,
    corpus.split_sizes: corpus_sql.SPLIT_BALANCE,
    corpus.cleaner_skew: corpus_sql.CLEANER_DIFFERENCES,
    models.binary_metrics: models_sql.ALERT_RULE_METRICS,
    models.alert_threshold_sweep: models_sql.ALERT_RULE_BY_THRESHOLD,
    models.weighted_metrics: models_sql.LEXICON_CLASS_METRICS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir).toArrow(), expected)
