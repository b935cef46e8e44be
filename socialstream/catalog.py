"""Named batch queries of the library, each a function of ``(spark, folder)``.

``folder`` holds the captured tables as ``<table>.parquet``.  Used by the
command line (``python -m socialstream``) to run a query by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from socialstream.plans import (
    feed_queries,
    friendship_queries,
    jobs,
    post_queries,
    published_jobs,
    quality_queries,
    replay_jobs,
    sketch_queries,
)

Query = Callable[[SparkSession, str], DataFrame]

BATCH_QUERIES: dict[str, Query] = {
    # Raw deliveries, ingest and quarantine.
    "feed_lines": feed_queries.feed_lines,
    "ingest_friendships": feed_queries.ingest_friendships,
    "ingest_posts": feed_queries.ingest_posts,
    "ingest_comments": feed_queries.ingest_comments,
    "ingest_rejects": feed_queries.ingest_rejects,
    "event_times": feed_queries.event_times,
    "feed_ingest_job": jobs.feed_ingest_job,
    "distinct_deliveries": feed_queries.distinct_deliveries,
    "redelivered_messages": feed_queries.redelivered_messages,
    "feed_hourly_volume": feed_queries.feed_hourly_volume,
    "late_rows_hourly": feed_queries.late_rows_hourly,
    # Friendships.
    "canonical_friendship_pairs": friendship_queries.canonical_friendship_pairs,
    "legacy_friendship_pairs": friendship_queries.legacy_friendship_pairs,
    "distinct_pairs_daily": friendship_queries.distinct_pairs_daily,
    "distinct_pairs_weekly": friendship_queries.distinct_pairs_weekly,
    "friendship_hours_daily": friendship_queries.friendship_hours_daily,
    "friendship_hours_weekly": friendship_queries.friendship_hours_weekly,
    "friendship_hours_daily_legacy": friendship_queries.friendship_hours_daily_legacy,
    "friendship_hours_weekly_legacy": friendship_queries.friendship_hours_weekly_legacy,
    "friendship_hours_all_time": friendship_queries.friendship_hours_all_time,
    "friendship_hours_all_time_raw": friendship_queries.friendship_hours_all_time_raw,
    "friendship_marker_snapshots": friendship_queries.friendship_marker_snapshots,
    "histogram_lines_daily": friendship_queries.histogram_lines_daily,
    "histogram_lines_weekly": friendship_queries.histogram_lines_weekly,
    "self_friendships": friendship_queries.self_friendships,
    "mirrored_friendships": friendship_queries.mirrored_friendships,
    "repeat_friendships": friendship_queries.repeat_friendships,
    # Posts.
    "direct_comments": post_queries.direct_comments,
    "post_comment_counts_hourly": post_queries.post_comment_counts_hourly,
    "post_comment_counts_daily": post_queries.post_comment_counts_daily,
    "post_comment_counts_weekly": post_queries.post_comment_counts_weekly,
    "top_posts_hourly": post_queries.top_posts_hourly,
    "top_posts_daily": post_queries.top_posts_daily,
    "top_posts_weekly": post_queries.top_posts_weekly,
    "top_posts_hourly_collapsed": post_queries.top_posts_hourly_collapsed,
    "top_posts_daily_collapsed": post_queries.top_posts_daily_collapsed,
    "trending_posts": post_queries.trending_posts,
    "ranking_lines_posts_hourly": post_queries.ranking_lines_posts_hourly,
    # Whole jobs and result channels.
    "friendship_histogram_job": jobs.friendship_histogram_job,
    "all_time_histogram_job": jobs.all_time_histogram_job,
    "top_posts_job": jobs.top_posts_job,
    "top_users_job": jobs.top_users_job,
    "all_channels_report": jobs.all_channels_report,
    "result_store_job": jobs.result_store_job,
    "results_history_job": published_jobs.results_history_job,
    "legacy_comparison_job": published_jobs.legacy_comparison_job,
    "late_corrections_job": replay_jobs.late_corrections_job,
    "replay_dataset_job": replay_jobs.replay_dataset_job,
    "channel_message_summary": jobs.channel_message_summary,
    "channel_reconciliation": jobs.channel_reconciliation,
    # Data quality and entities.
    "orphan_comments": quality_queries.orphan_comments,
    "dangling_replies": quality_queries.dangling_replies,
    "comments_before_post": quality_queries.comments_before_post,
    "user_activity_profile": quality_queries.user_activity_profile,
    "user_name_variants": quality_queries.user_name_variants,
    "current_posts": quality_queries.current_posts,
    "user_directory": quality_queries.user_directory,
    # Sketches and forecasts.
    "arrival_delay_quantiles": sketch_queries.arrival_delay_quantiles,
    "approx_distinct_commenters_daily": sketch_queries.approx_distinct_commenters_daily,
    "approx_active_users_hourly": sketch_queries.approx_active_users_hourly,
    "approx_top_posts_daily": sketch_queries.approx_top_posts_daily,
    "comment_volume_forecast": sketch_queries.comment_volume_forecast,
    "post_lifetime_curve": sketch_queries.post_lifetime_curve,
}
