"""Marker snapshots against a brute-force count, at several bucket widths."""

import datetime as dt
import random

import pytest

from socialstream.operators.snapshots import marker_snapshots
from socialstream.operators.arrival import max_before

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def friendships(spark, rows):
    """rows: (delivery_id, received_offset_seconds, event hour, is_marker)."""
    data = [
        (d, T0 + dt.timedelta(seconds=r), T0 + dt.timedelta(hours=h, minutes=7), -1 if m else 1, -1 if m else 2, m)
        for d, r, h, m in rows
    ]
    return spark.createDataFrame(
        data, "delivery_id bigint, received_at timestamp, ts timestamp, user_id_1 bigint, user_id_2 bigint, is_marker boolean"
    )


def brute(rows):
    out = {}
    for d, r, h, m in rows:
        if m:
            out[d] = sum(1 for _, r2, h2, m2 in rows if not m2 and h2 == h and r2 <= r)
    return out


def test_repeated_markers_and_empty_slot(spark):
    # Two lines, marker, one line, marker, all in slot 3; a marker for empty slot 5.
    rows = [(1, 0, 3, False), (2, 1, 3, False), (3, 2, 3, True), (4, 3, 3, False), (5, 4, 3, True), (6, 5, 5, True)]
    got = {r.marker_delivery_id: r.friendships for r in marker_snapshots(friendships(spark, rows)).collect()}
    assert got == {3: 2, 5: 3, 6: 0}


def test_equal_arrival_time_counts(spark):
    rows = [(1, 10, 2, False), (2, 10, 2, True), (3, 10, 2, False), (4, 11, 2, False)]
    got = {r.marker_delivery_id: r.friendships for r in marker_snapshots(friendships(spark, rows)).collect()}
    assert got == {2: 2}


@pytest.mark.parametrize("partitions", [1, 3, 8, 50])
def test_random_against_brute_force(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.randint(0, 400), rng.randint(0, 3), rng.random() < 0.15) for i in range(1, 400)]
    got = {r.marker_delivery_id: r.friendships for r in marker_snapshots(friendships(spark, rows), partitions).collect()}
    assert got == brute(rows)


def test_a_third_of_rows_at_one_instant(spark):
    rng = random.Random(11)
    rows = [(i, 100 if i % 3 == 0 else rng.randint(0, 400), rng.randint(0, 2), rng.random() < 0.1) for i in range(1, 600)]
    got = {r.marker_delivery_id: r.friendships for r in marker_snapshots(friendships(spark, rows), 8).collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_max_before_against_brute_force(spark, partitions):
    rng = random.Random(7)
    rows = [(i, "ab"[rng.randint(0, 1)], T0 + dt.timedelta(seconds=rng.randint(0, 300) if i % 3 else 5), rng.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "delivery_id bigint, feed string, received_at timestamp, v bigint")
    got = {r.delivery_id: r.m for r in max_before(df, "v", "m", keys=["feed"], partitions=partitions).collect()}
    for d, feed, at, _ in rows:
        earlier = [v for d2, f2, at2, v in rows if f2 == feed and (at2, d2) < (at, d)]
        assert got[d] == (max(earlier) if earlier else None)
