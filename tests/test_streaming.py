"""Streaming jobs equal their batch forms, across micro-batches and restarts.

Deliveries land as files; each run uses ``availableNow`` and stops when the
landed files are consumed, and a second run with the same checkpoint picks
up only the files that landed since.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from socialstream.operators import ingest as ing
from socialstream.plans import jobs as batch_jobs
from socialstream.streaming import jobs
from socialstream.sinks.files import read_documents
from socialstream.sinks.merged_tables import DAILY_COUNTS, compact, merge_batch
from socialstream.streaming.io import FEED_SCHEMA, RESULT_SCHEMA, await_all, read_published, read_stream
from tests.golden_data import COMMENTS, FRIENDSHIPS, POSTS
from tests.helpers import T0, deliveries, land, rows_of

CLOSE_COMMENT = "2100-01-01T00:00:00.000+0000|9|9|end of stream|end||9"
CLOSE_FRIENDSHIP = "2100-01-01T00:00:00.000+0000|9|8"


def slices(df, n):
    rows = sorted(df.collect(), key=lambda r: (r.received_at, r.delivery_id))
    size = -(-len(rows) // n)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_top_posts_stream_restart_equals_batch(spark, scratch):
    raw = deliveries(spark, COMMENTS + ["junk line", CLOSE_COMMENT], 3000)
    parts = slices(raw, 4)
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    for i, part in enumerate(parts[:2]):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
    await_all(jobs.top_posts_stream(read_stream(spark, landing), out, ck))
    for i, part in enumerate(parts[2:], start=2):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
    await_all(jobs.top_posts_stream(read_stream(spark, landing), out, ck))  # restart from the checkpoint
    got = spark.read.parquet(os.path.join(out, "rankings")).select("channel", "window_start", "rank", "post_id", "comments")
    want = batch_jobs.post_rankings_by_channel(ing.ingest(raw, "comment")).where("year(window_start) < 2090")
    assert rows_of(got) == rows_of(want)
    rejects = spark.read.parquet(os.path.join(out, "rejects", "comment")).collect()
    assert [r.line for r in rejects] == ["junk line"]
    text = spark.read.text(os.path.join(out, "text")).where("channel = 'query2_1d'").collect()
    assert [r.value for r in text] == ["2010-02-04T00:00:00 , 101 , 3 , 100 , 2 , 102 , 1"]


def test_friendship_histogram_stream_equals_batch(spark, scratch):
    raw = deliveries(spark, FRIENDSHIPS + [CLOSE_FRIENDSHIP], 1000)
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate(slices(raw, 3)):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
    out = os.path.join(scratch, "out")
    await_all(jobs.friendship_histogram_stream(read_stream(spark, landing), out, os.path.join(scratch, "ck")))
    got = spark.read.parquet(os.path.join(out, "histograms")).select("channel", "window_start", "hour_slot", "friendships")
    want = batch_jobs.histograms_by_channel(ing.ingest(raw, "friendship")).where("year(window_start) < 2090")
    assert rows_of(got) == rows_of(want)


def test_marker_snapshots_across_batches(spark, scratch):
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 1, 2, 2, 3, 4, 5)]
    lines = [
        "2026-01-05T03:00:00.000+0000|1|2",
        "2026-01-05T03:10:00.000+0000|1|3",
        "2026-01-05T03:00:00.000+0000|-1|-1",  # marker: 2 so far, plus the tie below
        "2026-01-05T03:20:00.000+0000|1|4",  # same arrival time as the marker, next batch
        "2026-01-05T03:30:00.000+0000|1|5",
        "2026-01-05T03:00:00.000+0000|-1|-1",  # marker: 4
        "2026-01-05T05:00:00.000+0000|-1|-1",  # marker of an empty slot: 0
    ]
    raw = deliveries(spark, lines, 1, received=at)
    rows = sorted(raw.collect(), key=lambda r: (r.received_at, r.delivery_id))
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate([rows[:3], rows[3:5], rows[5:]]):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
    closing = deliveries(spark, ["2100-01-01T00:00:00.000+0000|9|8"], 99, received=[T0 + dt.timedelta(days=1)])
    land(spark, closing, landing, 3)
    out = os.path.join(scratch, "out")
    await_all(jobs.all_time_histogram_stream(read_stream(spark, landing), out, os.path.join(scratch, "ck")))
    got = {r.marker_delivery_id: r.friendships for r in spark.read.parquet(os.path.join(out, "snapshots")).collect()}
    assert got == {3: 3, 6: 4, 7: 0}
    channel = spark.read.json(os.path.join(out, "channels")).collect()
    assert sorted(r.body for r in channel) == ["3 , 3", "3 , 4", "5 , 0"]


def test_marker_counts_ties_that_arrive_file_by_file(spark, scratch):
    lines = [f"2026-01-05T03:{i:02d}:00.000+0000|1|{i + 2}" for i in range(6)] + ["2026-01-05T03:00:00.000+0000|-1|-1"]
    at = [T0] * 6 + [T0 + dt.timedelta(seconds=5)]
    raw = deliveries(spark, [*lines, "2100-01-01T00:00:00.000+0000|9|8"], 1, received=[*at, T0 + dt.timedelta(days=1)])
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, row in enumerate(sorted(raw.collect(), key=lambda r: r.delivery_id)):
        land(spark, spark.createDataFrame([row], raw.schema), landing, i)
        await_all(jobs.all_time_histogram_stream(read_stream(spark, landing), out, os.path.join(scratch, "ck")))
    assert [r.friendships for r in spark.read.parquet(os.path.join(out, "snapshots")).collect()] == [6]


def test_result_store_stream_exactly_once(spark, scratch):
    # Result messages made up for the test, some malformed on purpose.
    rows = [
        (1, T0, "query2_1h", "2026-01-08T10:00:00 , 42 , 7"),
        (2, T0, "query4_1h", "x , y"),
        (3, T0, "QUERY2_1H", "a , b"),
        (4, T0, "query1_7d", "no comma"),
        (5, T0, "query1_7d", "ends with comma,"),
        (6, T0, "query3_1d", None),
        (7, T0, "query2_1h", "2026-01-08T10:00:00 , 42 , 7"),  # redelivered
    ]
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    land(spark, df.where("delivery_id <= 3"), landing, 0)
    await_all(jobs.result_store_stream(read_stream(spark, landing, RESULT_SCHEMA), out, ck))
    land(spark, df.where("delivery_id > 3"), landing, 1)
    await_all(jobs.result_store_stream(read_stream(spark, landing, RESULT_SCHEMA), out, ck))
    docs = spark.read.json(os.path.join(out, "documents")).collect()
    assert sorted((r.delivery_id, r.channel, r.Start, r.Values) for r in docs) == [
        (1, "query2_1h", "2026-01-08T10:00:00 ", "42 , 7"),
        (7, "query2_1h", "2026-01-08T10:00:00 ", "42 , 7"),
    ]
    malformed = spark.read.parquet(os.path.join(out, "malformed")).collect()
    assert sorted(r.delivery_id for r in malformed) == [4, 5, 6]


def test_daily_counts_incremental_any_split(spark, scratch):
    raw = deliveries(spark, COMMENTS * 3, 3000)  # every line delivered three times
    parts = slices(raw, 5)
    landing, table, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    for i, part in enumerate(parts):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
        if i % 2 == 0:  # stop and restart after some slices
            await_all(jobs.daily_counts_incremental(read_stream(spark, landing), table, ck))
    await_all(jobs.daily_counts_incremental(read_stream(spark, landing), table, ck))
    got = {(r.window_start, r.post_id): r.comments for r in jobs.read_daily_counts(spark, table).collect()}
    assert got == {(dt.datetime(2010, 2, 4), 100): 6, (dt.datetime(2010, 2, 4), 101): 9, (dt.datetime(2010, 2, 4), 102): 3}


def test_merged_table_survives_a_stop_and_compaction(spark, scratch):
    table = os.path.join(scratch, "table")
    day = dt.datetime(2026, 1, 5)

    def batch(*posts):
        return spark.createDataFrame([(day, p, 1) for p in posts], "window_start timestamp, post_id bigint, comments int")

    def counts():
        return {r.post_id: r.comments for r in jobs.read_daily_counts(spark, table).collect()}

    merge_batch(batch(1, 1, 2), DAILY_COUNTS, table, 0)
    merge_batch(batch(1), DAILY_COUNTS, table, 1)
    merge_batch(batch(1, 3), DAILY_COUNTS, table, 1)  # the batch is replayed after a stop
    assert counts() == {1: 3, 2: 1, 3: 1}
    compact(spark, DAILY_COUNTS, table)
    os.makedirs(os.path.join(table, "snapshots", "7-unfinished"))  # a compaction that was stopped
    assert counts() == {1: 3, 2: 1, 3: 1}
    merge_batch(batch(2), DAILY_COUNTS, table, 2)
    assert counts() == {1: 3, 2: 2, 3: 1}
    compact(spark, DAILY_COUNTS, table)
    assert counts() == {1: 3, 2: 2, 3: 1}


def test_store_stream_reads_what_the_ranking_stream_publishes(spark, scratch):
    raw = deliveries(spark, COMMENTS + [CLOSE_COMMENT], 3000)
    landing, out, store = (os.path.join(scratch, x) for x in ("landing", "out", "store"))
    for i, part in enumerate(slices(raw, 2)):
        land(spark, spark.createDataFrame(part, raw.schema), landing, i)
    await_all(jobs.top_posts_stream(read_stream(spark, landing), out, os.path.join(scratch, "ck")))
    published = read_published(spark, os.path.join(out, "channels"))
    await_all(jobs.result_store_stream(published, store, os.path.join(scratch, "ck2")))
    documents = read_documents(spark, os.path.join(store, "documents")).collect()
    windows = spark.read.parquet(os.path.join(out, "rankings")).select("channel", "window_start").distinct().count()
    assert len({r.delivery_id for r in documents}) == len(documents) == windows
    assert [(r.Start, r.Values) for r in documents if r.channel == "query2_1d"] == [
        ("2010-02-04T00:00:00 ", "101 , 3 , 100 , 2 , 102 , 1")
    ]


def test_feed_lines_stream(spark, scratch):
    sources = {}
    for feed, lines, start in [("friendship", FRIENDSHIPS, 1000), ("comment", COMMENTS + [None], 3000)]:
        landing = os.path.join(scratch, feed)
        land(spark, deliveries(spark, lines, start), landing, 0)
        sources[feed] = read_stream(spark, landing, FEED_SCHEMA)
    out = os.path.join(scratch, "out")
    jobs.stream_feed_lines(sources, out, os.path.join(scratch, "ck")).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "lines")).collect()
    assert len(got) == len(FRIENDSHIPS) + len(COMMENTS) + 1
    assert sum(r.value is None for r in got) == 1


def test_current_posts_and_directory_upserts(spark, scratch):
    from socialstream.operators.profiles import latest_versions

    # Post 100 is sent again with edited text, once with an older event time.
    posts = POSTS + [
        "2010-02-04T11:00:00.000+0000|100|1|hello again|Ada L",
        "2010-02-04T09:00:00.000+0000|100|1|older edit|ada",
    ]
    raw_posts = deliveries(spark, posts * 2, 2000)  # every line delivered twice
    raw_comments = deliveries(spark, COMMENTS, 3000)
    landing_p, landing_c = os.path.join(scratch, "posts"), os.path.join(scratch, "comments")
    post_parts, comment_parts = slices(raw_posts, 4), slices(raw_comments, 2)
    tables = os.path.join(scratch, "current"), os.path.join(scratch, "directory")
    for i in range(4):
        land(spark, spark.createDataFrame(post_parts[i], raw_posts.schema), landing_p, i)
        if i < 2:
            land(spark, spark.createDataFrame(comment_parts[i], raw_comments.schema), landing_c, i)
        if i % 2 == 1:  # stop and restart between slices
            await_all(jobs.current_posts_stream(read_stream(spark, landing_p), tables[0], os.path.join(scratch, "ck1")))
            await_all(jobs.user_directory_stream(read_stream(spark, landing_p), read_stream(spark, landing_c), tables[1],
                                                 os.path.join(scratch, "ck2")))
    accepted_posts = ing.ingest(raw_posts, "post", ("received_at",))
    want = latest_versions(accepted_posts, "post_id", ["user_id", "post", "user_name"]).select(
        "post_id", "ts", "user_id", "post", "user_name", "versions")
    assert rows_of(jobs.read_current_posts(spark, tables[0])) == rows_of(want)
    got = {r.post_id: (r.post, r.versions) for r in jobs.read_current_posts(spark, tables[0]).collect()}
    assert got[100] == ("hello again", 6)
    cols = ["user_id", "user_name", "ts", "received_at", "delivery_id"]
    authored = accepted_posts.select(*cols).unionByName(ing.ingest(raw_comments, "comment", ("received_at",)).select(*cols))
    want_dir = latest_versions(authored, "user_id", ["user_name"], count_name="lines").select(
        "user_id", "user_name", F.col("ts").alias("name_ts"), "lines")
    assert rows_of(jobs.read_user_directory(spark, tables[1])) == rows_of(want_dir)
    directory = {r.user_id: (r.user_name, r.lines) for r in jobs.read_user_directory(spark, tables[1]).collect()}
    assert directory[1] == ("Ada L", 8)


def test_ingest_stream_feeds_typed_jobs(spark, scratch):
    raw_c = deliveries(spark, COMMENTS + ["junk line", CLOSE_COMMENT], 3000)
    marker = "2010-02-04T10:00:00.000+0000|-1|-1"
    raw_f = deliveries(spark, FRIENDSHIPS + [marker, "ts|user_id_1|user_id_2", CLOSE_FRIENDSHIP], 1000)
    silver, ck = os.path.join(scratch, "silver"), os.path.join(scratch, "ck")
    for feed, raw in [("comment", raw_c), ("friendship", raw_f)]:
        landing = os.path.join(scratch, "landing", feed)
        for i, part in enumerate(slices(raw, 3)):
            land(spark, spark.createDataFrame(part, raw.schema), landing, i)
        jobs.ingest_stream(read_stream(spark, landing), feed, silver, ck).awaitTermination()
    rejected = spark.read.parquet(os.path.join(silver, "comment")).where("outcome = 'rejected'").collect()
    assert [r.line for r in rejected] == ["junk line"]

    out = os.path.join(scratch, "out")
    queries = jobs.top_posts_stream(jobs.read_ingested(spark, silver, "comment"), out, os.path.join(scratch, "ck2"))
    assert len(queries) == 1  # typed input: no second read for quarantine
    await_all(queries)
    got = spark.read.parquet(os.path.join(out, "rankings")).select("channel", "window_start", "rank", "post_id", "comments")
    want = batch_jobs.post_rankings_by_channel(ing.ingest(raw_c, "comment")).where("year(window_start) < 2090")
    assert rows_of(got) == rows_of(want)

    out2 = os.path.join(scratch, "out2")
    await_all(jobs.all_time_histogram_stream(jobs.read_ingested(spark, silver, "friendship"), out2, os.path.join(scratch, "ck3")))
    snaps = {r.marker_delivery_id: r.friendships for r in spark.read.parquet(os.path.join(out2, "snapshots")).collect()}
    assert snaps == {1000 + len(FRIENDSHIPS): 4}  # four earlier lines in the 10h slot


def test_text_stream_lines(spark, scratch):
    from socialstream.streaming.io import read_text_stream

    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("2010-02-04T10:00:00.000+0000|1|2\n2010-02-04T10:00:00.000+0000|-1|-1\n")
    out = os.path.join(scratch, "out")
    q = read_text_stream(spark, landing).writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start(out)
    q.awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == [
        "2010-02-04T10:00:00.000+0000|-1|-1", "2010-02-04T10:00:00.000+0000|1|2"]


def test_rows_more_than_48_hours_late_are_dropped(spark, scratch):
    lines = [
        "2010-02-04T10:00:00.000+0000|1|1|c|U||1",
        "2010-02-09T10:00:00.000+0000|2|1|c|U||2",  # moves the watermark to 02-07 10:00
        "2010-02-09T10:10:00.000+0000|4|1|c|U||2",  # one more batch: late rows are filtered
        # with the watermark of two batches back, eviction with that of the last one
        "2010-02-04T10:30:00.000+0000|3|1|c|U||1",  # five days late: dropped
        CLOSE_COMMENT,
    ]
    raw = deliveries(spark, lines, 3000)
    landing = os.path.join(scratch, "landing")
    for i, row in enumerate(sorted(raw.collect(), key=lambda r: r.delivery_id)):
        land(spark, spark.createDataFrame([row], raw.schema), landing, i)
    out = os.path.join(scratch, "out")
    await_all(jobs.top_posts_stream(read_stream(spark, landing), out, os.path.join(scratch, "ck")))
    hourly = spark.read.parquet(os.path.join(out, "rankings")).where("channel = 'query2_1h' AND year(window_start) < 2090")
    assert sorted((r.window_start.day, r.post_id, r.comments) for r in hourly.collect()) == [(4, 1, 1), (9, 2, 2)]


def changed_state_rows(spark, scratch, feeds, run):
    """Run a job over one hour of 40 made-up lines with different users and posts; the state rows it changed in its first batch."""
    texts = {
        "friendship": lambda i: f"2026-01-05T10:{i:02d}:00.000+0000|{i}|{i + 100}",
        "post": lambda i: f"2026-01-05T10:{i:02d}:00.000+0000|{i}|{i}|text|ann",
        "comment": lambda i: f"2026-01-05T10:{i:02d}:00.000+0000|{i}|{i}|text|ann||{i}",
    }
    for feed in feeds:
        land(spark, deliveries(spark, [texts[feed](i) for i in range(40)]), os.path.join(scratch, feed), 0)
    queries = run(*(read_stream(spark, os.path.join(scratch, feed)) for feed in feeds), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    await_all(queries)
    return sum(operator["numRowsUpdated"] for operator in queries[-1].recentProgress[0]["stateOperators"])


def test_histogram_keeps_one_state_row_per_window(spark, scratch):
    assert changed_state_rows(spark, scratch, ["friendship"], jobs.friendship_histogram_stream) == 2


def test_user_ranking_keeps_one_state_row_per_window(spark, scratch):
    assert changed_state_rows(spark, scratch, ["friendship", "post", "comment"], jobs.top_users_stream) == 3


def test_post_ranking_keeps_one_state_row_per_window(spark, scratch):
    assert changed_state_rows(spark, scratch, ["comment"], jobs.top_posts_stream) == 3
