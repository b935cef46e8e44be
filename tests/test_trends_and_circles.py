"""Trending posts, circles of friends and both versions of published lines, against plain versions."""

import datetime as dt
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from socialstream.operators import circles
from socialstream.operators.circles import friend_pairs, friendship_clustering, friendship_cores
from socialstream.operators.trending import trending_posts
from socialstream.plans import published_jobs
from tests.golden_data import COMMENTS, FRIENDSHIPS, POSTS
from tests.helpers import deliveries, write_tables

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_trending_equals_direct_sum(spark):
    rng = random.Random(6)
    # Two months and then, after years, one more day; some comments lie exactly on the hour.
    seconds = [rng.randrange(0, 60 * 86_400, 300) for _ in range(150)] + [4 * 365 * 86_400 + rng.randrange(86_400) for _ in range(30)]
    comments = [(START + dt.timedelta(seconds=s), int(25 * rng.random() ** 2)) for s in seconds]
    found = {}
    for r in trending_posts(spark.createDataFrame(comments, "ts timestamp, post_id bigint")).collect():
        found.setdefault(r["window_start"].replace(tzinfo=dt.timezone.utc), []).append((r["rank"], r["post_id"], r["score"]))
    hours = {ts.replace(minute=0, second=0) for ts, _ in comments}
    assert set(found) == hours
    for hour, ranked in found.items():
        end, scores = hour + dt.timedelta(hours=1), {}
        for ts, post in comments:
            if ts < end:
                scores[post] = scores.get(post, 0) + 0.5 ** ((end - ts).total_seconds() / 21_600)
        want = sorted((s for s in scores.values() if s >= 0.001), reverse=True)[:10]
        ranked.sort()
        assert [r for r, _, _ in ranked] == list(range(1, len(want) + 1))
        assert [s for _, _, s in ranked] == pytest.approx(want, rel=1e-9)
        assert all(scores[post] == pytest.approx(s, rel=1e-9) for _, post, s in ranked)


def friendships(spark, pairs):
    rows = [(a, b, False) for a, b in pairs] + [(b, a, False) for a, b in pairs[:5]] + [(1, 1, False), (-1, -1, True)]
    return spark.createDataFrame(rows, "user_id_1 bigint, user_id_2 bigint, is_marker boolean").withColumns(
        {"delivery_id": F.lit(1), "ts": F.lit("2026-01-05").cast("timestamp")}
    )


def peel(friends):
    """Core numbers by removing the user with the fewest friends again and again."""
    friends, core, k = {u: set(f) for u, f in friends.items()}, {}, 0
    while friends:
        user = min(friends, key=lambda u: len(friends[u]))
        k = max(k, len(friends[user]))
        core[user] = k
        for other in friends.pop(user):
            friends[other].discard(user)
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_circles_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = sorted({tuple(sorted(rng.sample(range(40), 2))) for _ in range(110)} | {(0, i) for i in range(40, 60)} | set(combinations(range(50, 55), 2)))
    friends = {}
    for a, b in pairs:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    known = friend_pairs(friendships(spark, pairs))
    assert {r["user_id"]: r["core_number"] for r in friendship_cores(known).collect()} == peel(friends)
    for r in friendship_clustering(known).collect():
        own = friends.pop(r["user_id"])
        closed = sum((a, b) in pairs for a, b in combinations(sorted(own), 2))
        assert (r["friends"], r["triangles"]) == (len(own), closed)
        assert r["clustering"] == (pytest.approx(closed / (len(own) * (len(own) - 1) / 2)) if len(own) > 1 else None)
    assert not friends


def test_core_rounds_do_not_shuffle_friendships_to_find_numbers(spark, monkeypatch):
    plans, cut = [], circles.cut_lineage
    monkeypatch.setattr(circles, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        friendship_cores(friend_pairs(friendships(spark, [(a, a + 1) for a in range(9)]))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    rounds = [plan.splitlines() for plan in plans[2:]]
    assert len(rounds) > 1
    for lines in rounds:
        kept = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        join = max(i for i in range(kept) if "Join" in lines[i])
        assert not any("Exchange" in line for line in lines[join:kept])


def test_nobody_has_friends(spark):
    nobody = friend_pairs(friendships(spark, []))
    assert friendship_cores(nobody).count() == friendship_clustering(nobody).count() == 0


def test_legacy_lines_beside_intended_ones(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "in"), friendship_log=deliveries(spark, [*FRIENDSHIPS, "2026-01-05T10:00:00.000+0000|5|1", "2026-01-05T10:00:00.000+0000|5|2"]),
                          post_log=deliveries(spark, POSTS), comment_log=deliveries(spark, COMMENTS))
    out = os.path.join(scratch, "out")
    rows = {(r["channel"], str(r["window_start"])[:10]): r for r in published_jobs.run_legacy_comparison_job(spark, folder, out, publish="legacy_line").collect()}
    day = rows["query1_24h", "2026-01-05"]
    assert (day["line"], day["legacy_line"], day["changed"]) == ("2026-01-05 , 2_10", "2026-01-05 , 1_10", True)
    assert rows["query2_1d", "2010-02-04"]["line"] == "2010-02-04T00:00:00 , 101 , 3 , 100 , 2 , 102 , 1"
    assert not rows["query2_1d", "2010-02-04"]["changed"]
    published = {(r["channel"], r["body"]) for r in spark.read.json(f"{out}/channels").collect()}
    assert published == {(r["channel"], r["legacy_line"]) for r in rows.values()} | {(r["channel"], r["legacy_line"]) for r in spark.read.parquet(f"{out}/comparison").collect()}
    assert sorted(os.listdir(f"{out}/text")) == ["legacy_line", "line"]
