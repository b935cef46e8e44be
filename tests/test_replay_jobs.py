"""Clean replays and corrections of late windows, on lines made up here."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from socialstream.operators.arrival import number_rows
from socialstream.operators.documents import to_documents
from socialstream.plans import replay_jobs
from socialstream.sinks.document_store import read_store
from socialstream.sinks.files import as_messages, write_documents
from socialstream.sources.feeds import read_in_order
from tests.helpers import T0, deliveries, rows_of, write_tables


def test_replay_numbers_without_gaps_reads_back_and_repeats(spark, scratch):
    rng = random.Random(4)
    at = lambda i: (dt.datetime(2026, 1, 5) + dt.timedelta(seconds=0 if i % 3 == 0 else rng.randrange(9000))).strftime("%Y-%m-%dT%H:%M:%S.000+0000")
    friendships = [f"{at(i)}|{i}|{i + 1}" + "\r" * (i % 5 == 0) for i in range(300)]
    friendships += friendships[:20] + [f"{at(1)}|-1|-1", "junk", None]
    posts = [f"{at(i)}|{i}|1|text {i}|ann" for i in range(30)]
    folder = write_tables(spark, os.path.join(scratch, "in"), friendship_log=deliveries(spark, friendships), post_log=deliveries(spark, posts, 5000),
                          comment_log=deliveries(spark, [], 9000))
    out = os.path.join(scratch, "out")
    replay = replay_jobs.run_replay_dataset_job(spark, folder, out).collect()

    def wanted(lines, start):
        first = {}
        for i, line in enumerate(lines):
            if line and line != "junk":
                first.setdefault(line, start + i)
        return [(n + 1, i, line) for n, (_, i, line) in enumerate(sorted((line[:19], i, line) for line, i in first.items()))]

    for feed, lines, start in (("friendship", friendships, 1), ("post", posts, 5000), ("comment", [], 9000)):
        found = sorted((r["position"], r["delivery_id"], r["line"]) for r in replay if r["feed"] == feed)
        assert found == wanted(lines, start)
        text = read_in_order(spark, f"{out}/text/{feed}")
        assert sorted(map(tuple, text.collect())) == [(n, line) for n, _, line in found]
    # A second run over the output keeps every line and its position.
    again = {feed: spark.createDataFrame([(r["position"], T0, r["line"]) for r in replay if r["feed"] == feed], "delivery_id bigint, received_at timestamp, line string")
             for feed in ("friendship", "post", "comment")}
    second = write_tables(spark, os.path.join(scratch, "again"), **{f"{feed}_log": df for feed, df in again.items()})
    assert rows_of(replay_jobs.replay_dataset(spark, second), ["feed", "position", "line"]) == sorted(((r["feed"], r["position"], r["line"]) for r in replay), key=repr)


def test_corrections_replace_stored_documents_once(spark, scratch):
    comment = lambda time, i, post: f"2026-01-05T{time}:00.000+0000|{i}|{i}|text|ann||{post}"
    # The third line comes after a line of the next hour, so it is late for its hour and in time for its day.
    comments = [comment("10:10", 1, 7), comment("11:05", 2, 7), comment("10:20", 3, 8), comment("11:06", 4, 9)]
    folder = write_tables(spark, os.path.join(scratch, "in"), friendship_log=deliveries(spark, []), post_log=deliveries(spark, []), comment_log=deliveries(spark, comments))
    store = os.path.join(scratch, "store")
    published = spark.createDataFrame([("query2_1h", "2026-01-05T10:00:00 , 7 , 1"), ("query2_1h", "2026-01-05T11:00:00 , 7 , 1 , 9 , 1")], "channel string, line string")
    write_documents(to_documents(as_messages(published)), f"{store}/documents")

    found = replay_jobs.run_late_corrections_job(spark, folder, os.path.join(scratch, "run1"), store=store)
    ten = dt.datetime(2026, 1, 5, 10)
    assert rows_of(found) == [
        ("query2_1h", ten, 1, "2026-01-05T10:00:00 , 7 , 1", "2026-01-05T10:00:00 , 7 , 1 , 8 , 1"),
        ("query3_1h", ten, 1, "2026-01-05T10:00:00 , 1 , 1", "2026-01-05T10:00:00 , 1 , 1 , 3 , 1"),
    ]
    current = rows_of(read_store(spark, store))
    assert current == [
        ("query2_1h", "2026-01-05T10:00:00 ", "7 , 1 , 8 , 1"),
        ("query2_1h", "2026-01-05T11:00:00 ", "7 , 1 , 9 , 1"),
        ("query3_1h", "2026-01-05T10:00:00 ", "1 , 1 , 3 , 1"),
    ]
    channels = spark.read.json(os.path.join(scratch, "run1", "channels"))
    assert rows_of(channels.select("channel", F.col("body").alias("final_line"))) == rows_of(found, ["channel", "final_line"])
    replay_jobs.run_late_corrections_job(spark, folder, os.path.join(scratch, "run2"), store=store)
    assert rows_of(read_store(spark, store)) == current


def test_numbering_does_not_shuffle_rows_again(spark):
    rows = spark.createDataFrame([(i % 2, 9 - i, "text") for i in range(10)], "feed int, ts int, line string")
    numbered = number_rows(rows, ["feed"], ["ts"], "position", partitions=3)
    assert sorted((r.feed, r.ts, r.position) for r in numbered.collect()) == [(f, t, n + 1) for f in (0, 1) for n, t in enumerate(range(1 - f, 10, 2))]
    shuffles = [x for x in numbered._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in x]
    assert shuffles and not any("ts" in x or "line" in x for x in shuffles)
