"""Jobs over published lines: the typed history of results, and both versions of the jobs' rules.

``run_*`` functions write everything below an output folder; the functions of ``(spark, folder)``
run the same job into a fresh folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.activity import union_activity
from socialstream.operators.friendships import PAIRS_CANONICAL, PAIRS_LEGACY
from socialstream.operators.published import newest_results, parse_results
from socialstream.operators.ranking import TIES_COLLAPSE, TIES_KEEP
from socialstream.operators.render import histogram_lines, ranking_lines
from socialstream.plans.inputs import land_feed
from socialstream.plans.jobs import histograms_by_channel, post_rankings_by_channel, user_rankings_by_channel
from socialstream.session import new_run_folder, use_utc
from socialstream.sinks.files import as_messages, output_path, publish_results, store_table, write_text_per_channel
from socialstream.sources.feeds import read_results

INTENDED, LEGACY = "line", "legacy_line"


def run_results_history_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Write the typed results table, newest message of every window, and quarantine malformed messages."""
    use_utc(spark)
    parsed = parse_results(read_results(spark, folder))
    malformed = parsed.where("window_start is null").select("delivery_id", "received_at", "channel", "body")
    store_table(malformed, output_path(out, "malformed"), overwrite)
    return store_table(newest_results(parsed), output_path(out, "results"), overwrite, partition_by=["channel"])


def _lines(feeds: list[DataFrame], pairs: str, ties: str, name: str) -> DataFrame:
    friendships, posts, comments = feeds
    lines = union_activity(
        histogram_lines(histograms_by_channel(friendships, pairs=pairs), ["channel"]),
        ranking_lines(post_rankings_by_channel(comments, ties=ties), "post_id", "comments", ["channel"]),
        ranking_lines(user_rankings_by_channel(friendships, posts, comments, ties=ties), "user_id", "score", ["channel"]),
    )
    return lines.withColumnRenamed("line", name)


def run_legacy_comparison_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False, publish: str = INTENDED) -> DataFrame:
    """Write each window's line under the intended and the legacy rules and publish one version.

    ``publish`` names the column to publish, ``line`` or ``legacy_line``.  Legacy histograms keep
    their one-sided pairs, and legacy rankings one id per distinct count.
    """
    feeds = [land_feed(spark, folder, feed, out, overwrite) for feed in ("friendship", "post", "comment")]
    both = _lines(feeds, PAIRS_CANONICAL, TIES_KEEP, INTENDED).join(_lines(feeds, PAIRS_LEGACY, TIES_COLLAPSE, LEGACY), ["channel", "window_start"])
    compared = store_table(both.withColumn("changed", F.col(INTENDED) != F.col(LEGACY)), output_path(out, "comparison"), overwrite)
    for version in (INTENDED, LEGACY):
        write_text_per_channel(compared, output_path(out, f"text/{version}"), version, overwrite)
    publish_results(as_messages(compared, publish, ("channel", publish)), output_path(out, "channels"), overwrite)
    return compared


def results_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed entries of all published rankings and histograms, newest version of each window."""
    return run_results_history_job(spark, folder, new_run_folder(spark, "results_history"))


def legacy_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which published lines differ between the intended and the legacy rules."""
    return run_legacy_comparison_job(spark, folder, new_run_folder(spark, "legacy_comparison"))
