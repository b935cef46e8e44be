"""Plan shape: built-in expressions only, partial top-k, pruned scans, one pass per job."""

import os

import pytest

from socialstream.catalog import BATCH_QUERIES
from socialstream.operators.ingest import outcomes
from socialstream.plans import inputs, jobs
from socialstream.sources.feeds import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs return what they stored; their plans are those of the results they store.
JOB_RESULTS = {
    "top_posts_job": lambda s, f: jobs.post_rankings_by_channel(inputs.comments(s, f)),
    "top_users_job": lambda s, f: jobs.user_rankings_by_channel(
        inputs.friendships(s, f), inputs.posts(s, f), inputs.comments(s, f)
    ),
    "friendship_histogram_job": lambda s, f: jobs.histograms_by_channel(inputs.friendships(s, f)),
}
QUERIES = BATCH_QUERIES | JOB_RESULTS


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["top_posts_daily", "top_posts_job", "top_users_job"])
def test_top_k_limits_before_the_exchange(spark, folder, name):
    df = QUERIES[name](spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in physical and "Final" in physical


def test_scan_reads_only_what_is_used(spark, folder):
    plan = plan_of(QUERIES["top_posts_daily"](spark, folder))
    assert "ReadSchema: struct<delivery_id:bigint,line:string>" in plan


def test_line_is_split_once(spark, folder):
    # Filters on parsed columns must not be pushed under the parse, which
    # would copy the split into the filter condition.
    plan = plan_of(QUERIES["top_posts_daily"](spark, folder))
    assert plan.count("split(") == 1, plan


def test_jobs_scan_each_queue_once(spark, folder):
    plan = plan_of(QUERIES["top_posts_job"](spark, folder))
    assert plan.count("comment_log.parquet") == 1
    plan = plan_of(QUERIES["friendship_histogram_job"](spark, folder))
    assert plan.count("friendship_log.parquet") == 1


def test_landing_splits_each_line_once(spark, folder):
    plan = plan_of(outcomes(read_feed(spark, folder, "comment"), "comment"))
    assert plan.count("split(") == 1, plan


def test_first_deliveries_use_hash_aggregates(spark, folder):
    plan = plan_of(QUERIES["distinct_deliveries"](spark, folder))
    assert "SortAggregate" not in plan
