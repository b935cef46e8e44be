"""Properties that must hold for any input: symmetry, order independence, conservation."""

import random

import pytest
from pyspark.sql import functions as F

from socialstream.catalog import BATCH_QUERIES
from tests.helpers import deliveries, rows_of, write_tables


def made_up_lines(seed, n=400):
    """Random friendship, post and comment lines over a few days (made up for the test)."""
    rng = random.Random(seed)

    def ts():
        return f"2026-01-{rng.randint(5, 9):02d}T{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00.000+0000"

    friendships = [f"{ts()}|{rng.randint(1, 30)}|{rng.randint(1, 30)}" for _ in range(n)]
    posts = [f"{ts()}|{100 + rng.randint(0, 40)}|{rng.randint(1, 30)}|text|name" for _ in range(n // 4)]
    comments = [
        f"{ts()}|{1000 + i}|{rng.randint(1, 30)}|c|name||{100 + rng.randint(0, 40)}" if rng.random() < 0.7
        else f"{ts()}|{1000 + i}|{rng.randint(1, 30)}|c|name|{1000 + rng.randint(0, max(i - 1, 0))}"
        for i in range(n)
    ]
    return friendships, posts, comments


def folder_of(spark, base, friendships, posts, comments, shuffle_seed=None):
    def table(lines, start):
        df = deliveries(spark, lines, start)
        if shuffle_seed is not None:
            df = df.orderBy(F.rand(shuffle_seed)).repartition(7)
        return df

    return write_tables(spark, base, friendship_log=table(friendships, 1), post_log=table(posts, 10_000),
                        comment_log=table(comments, 20_000))


@pytest.fixture(scope="module")
def lines():
    return made_up_lines(1)


@pytest.fixture(scope="module")
def base_folder(spark, tmp_path_factory, lines):
    return folder_of(spark, str(tmp_path_factory.mktemp("base")), *lines)


def test_mirroring_pairs_keeps_canonical_histograms(spark, tmp_path_factory, lines, base_folder):
    friendships, posts, comments = lines
    rng = random.Random(2)
    mirrored = []
    for line in friendships:
        ts, a, b = line.split("|")
        mirrored.append(f"{ts}|{b}|{a}" if rng.random() < 0.5 else line)
    other = folder_of(spark, str(tmp_path_factory.mktemp("mirrored")), mirrored, posts, comments)
    for name in ["friendship_hours_daily", "friendship_hours_weekly", "friendship_hours_all_time", "distinct_pairs_daily"]:
        assert rows_of(BATCH_QUERIES[name](spark, base_folder)) == rows_of(BATCH_QUERIES[name](spark, other)), name
