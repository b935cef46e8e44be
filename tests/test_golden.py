"""Hand-written golden inputs and their expected results.

2010-02-04 is a Thursday, so the first two friendship lines straddle an
hour, day and week boundary.  Line 4 mirrors line 3 and line 5 repeats it;
lines 6 and 7 collide under the legacy pair ordering; line 8 is the same
pair in another hour, line 9 the same pair and hour on another day.
"""


import pytest

from socialstream.catalog import BATCH_QUERIES
from tests.golden_data import COMMENTS, FRIENDSHIPS, POSTS
from tests.helpers import deliveries, write_tables

@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(
        spark,
        folder,
        friendship_log=deliveries(spark, FRIENDSHIPS, 1000),
        post_log=deliveries(spark, POSTS, 2000),
        comment_log=deliveries(spark, COMMENTS, 3000),
    )


def histogram(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.window_start.strftime("%m-%d"), {})[r.hour_slot] = r.friendships
    return out


def ranking(df, id_col, score_col):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.window_start, r.rank)):
        out.setdefault(r.window_start.strftime("%m-%d %H"), []).append((r[id_col], r[score_col]))
    return out


def run(spark, folder, name):
    return BATCH_QUERIES[name](spark, folder)


def test_daily_histogram(spark, golden):
    assert histogram(run(spark, golden, "friendship_hours_daily")) == {
        "02-03": {23: 1}, "02-04": {0: 1, 10: 1, 11: 2, 12: 1}, "02-05": {10: 1}}


def test_daily_histogram_legacy_pairs(spark, golden):
    assert histogram(run(spark, golden, "friendship_hours_daily_legacy")) == {
        "02-03": {23: 1}, "02-04": {0: 1, 10: 2, 11: 1, 12: 1}, "02-05": {10: 1}}


def test_weekly_histogram(spark, golden):
    assert histogram(run(spark, golden, "friendship_hours_weekly")) == {
        "01-28": {23: 1}, "02-04": {0: 1, 10: 1, 11: 2, 12: 1}}


def test_all_time_histograms(spark, golden):
    raw = {r.hour_slot: r.friendships for r in run(spark, golden, "friendship_hours_all_time_raw").collect()}
    distinct = {r.hour_slot: r.friendships for r in run(spark, golden, "friendship_hours_all_time").collect()}
    assert raw == {0: 1, 10: 4, 11: 2, 12: 1, 23: 1}
    assert distinct == {0: 1, 10: 1, 11: 2, 12: 1, 23: 1}


def test_top_posts(spark, golden):
    assert ranking(run(spark, golden, "top_posts_hourly"), "post_id", "comments") == {
        "02-04 10": [(100, 2), (101, 2), (102, 1)], "02-04 11": [(101, 1)]}
    assert ranking(run(spark, golden, "top_posts_hourly_collapsed"), "post_id", "comments") == {
        "02-04 10": [(100, 2), (102, 1)], "02-04 11": [(101, 1)]}
    assert ranking(run(spark, golden, "top_posts_daily"), "post_id", "comments") == {
        "02-04 00": [(101, 3), (100, 2), (102, 1)]}


def test_lines(spark, golden):
    daily = {r.window_start.strftime("%m-%d"): r.line for r in run(spark, golden, "histogram_lines_daily").collect()}
    assert daily["02-04"] == "2010-02-04 , 1_0 , 1_10 , 2_11 , 1_12"
    hourly = {r.window_start.strftime("%H"): r.line for r in run(spark, golden, "ranking_lines_posts_hourly").collect()}
    assert hourly["10"] == "2010-02-04T10:00:00 , 100 , 2 , 101 , 2 , 102 , 1"
    report = run(spark, golden, "all_channels_report").collect()
    channels = {r.channel for r in report}
    assert channels == {"query1_24h", "query1_7d", "query2_1h", "query2_1d", "query2_1w", "query3_1h", "query3_1d", "query3_1w"}


def test_rankings_keep_at_most_ten(spark, tmp_path_factory):
    # Twelve posts with twelve different counts, then twelve with the same count.
    lines = []
    cid = 1
    for post in range(12):
        for _ in range(post + 1):
            lines.append(f"2010-02-04T10:{cid % 60:02d}:00.000+0000|{cid}|1|c|U||{500 + post}")
            cid += 1
    for post in range(12):
        lines.append(f"2010-02-05T10:00:00.000+0000|{cid}|1|c|U||{700 + post}")
        cid += 1
    folder = str(tmp_path_factory.mktemp("twelve"))
    write_tables(spark, folder, comment_log=deliveries(spark, lines))
    keep = ranking(run(spark, folder, "top_posts_daily"), "post_id", "comments")
    assert [c for _, c in keep["02-04 00"]] == list(range(12, 2, -1))
    assert keep["02-05 00"] == [(700 + i, 1) for i in range(10)]
    collapsed = ranking(run(spark, folder, "top_posts_daily_collapsed"), "post_id", "comments")
    assert collapsed["02-05 00"] == [(700, 1)]
