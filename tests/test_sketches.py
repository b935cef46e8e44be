"""Approximate queries against exact answers on the captured tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from socialstream.operators.sketches import approx_top_k
from socialstream.plans import inputs, sketch_queries
from socialstream.operators.activity import direct_comments, user_actions
from socialstream.operators.windows import DAY, HOUR, with_window


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_commenters_within_five_percent(spark, folder):
    est = sketch_queries.approx_distinct_commenters_daily(spark, folder)
    exact = with_window(direct_comments(inputs.comments(spark, folder)), DAY).groupBy("window_start", "post_id").agg(
        F.count_distinct("user_id").alias("exact")
    )
    rows = est.join(exact, ["window_start", "post_id"], "full").collect()
    assert rows and all(r.commenters is not None and abs(r.commenters - r.exact) <= 0.05 * r.exact for r in rows)


def test_active_users_within_five_percent(spark, folder):
    est = sketch_queries.approx_active_users_hourly(spark, folder)
    actions = user_actions(inputs.friendships(spark, folder), inputs.posts(spark, folder), inputs.comments(spark, folder))
    exact = with_window(actions, HOUR).groupBy("window_start").agg(F.count_distinct("user_id").alias("exact"))
    rows = est.join(exact, "window_start", "full").collect()
    assert rows and all(abs(r.active_users - r.exact) <= 0.05 * r.exact for r in rows)


def test_delay_quantiles_rank_bound(spark, folder):
    got = {r.feed: r for r in sketch_queries.arrival_delay_quantiles(spark, folder).collect()}
    extra = ("received_at",)
    frames = {
        "friendship": inputs.friendships(spark, folder, extra).where(~F.col("is_marker")),
        "post": inputs.posts(spark, folder, extra),
        "comment": inputs.comments(spark, folder, extra),
    }
    for feed, df in frames.items():
        delays = sorted(
            (r[0] for r in df.select((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).collect())
        )
        n = len(delays)
        row = got[feed]
        assert row.rows == n and row.max_delay == delays[-1]
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def check_heavy_hitters(listed, exact, eps=0.001):
    """The error and membership guarantees, per group."""
    for day, counts in exact.items():
        n = sum(counts.values())
        e = eps * n
        top = sorted(counts.values(), reverse=True)
        c10 = top[9] if len(top) >= 10 else 0
        got = listed.get(day, {})
        assert len(got) <= 10
        for post, est in got.items():
            assert abs(est - counts[post]) <= e
            assert counts[post] >= c10 - 2 * e
        for post, c in counts.items():
            if c > c10 + 2 * e:
                assert post in got


def test_approx_top_posts_bounds(spark, folder):
    listed = {}
    for r in sketch_queries.approx_top_posts_daily(spark, folder).collect():
        listed.setdefault(r.window_start, {})[r.post_id] = r.comments_est
    exact = {}
    daily = with_window(direct_comments(inputs.comments(spark, folder)), DAY).groupBy("window_start", "post_id").count()
    for r in daily.collect():
        exact.setdefault(r.window_start, {})[r.post_id] = r["count"]
    check_heavy_hitters(listed, exact)


def test_heavy_hitter_error_bound_with_few_counters(spark):
    # Skewed made-up stream over many partitions with room for 70 items (epsilon 0.05).
    rows = [(1, i % 7 if i % 3 else 1000 + i % 500) for i in range(20000)]
    df = spark.createDataFrame(rows, "g bigint, item bigint").repartition(16)
    est = {r.item: r.estimate for r in approx_top_k(df, "g", "item", 50, 0.05).collect()}
    exact = {}
    for _, item in rows:
        exact[item] = exact.get(item, 0) + 1
    for item, c in exact.items():
        assert abs(c - est.get(item, 0)) <= 0.05 * len(rows)
