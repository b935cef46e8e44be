"""Job runners write what the queries return, and refuse to overwrite unless asked."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from socialstream.catalog import BATCH_QUERIES
from socialstream.operators.documents import to_documents
from socialstream.plans import feed_queries, jobs
from socialstream.session import require_checkpoint_root
from tests.golden_data import COMMENTS, FRIENDSHIPS, POSTS
from tests.helpers import T0, deliveries, rows_of, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sinks"))
    # Result messages made up for the test, one malformed and one on an unknown channel.
    results = spark.createDataFrame(
        [(1, T0, "query2_1d", "2010-02-04T00:00:00 , 101 , 3"), (2, T0, "query2_1d", "broken"),
         (3, T0, "query9_1h", "a , b")],
        "delivery_id bigint, received_at timestamp, channel string, body string",
    )
    return write_tables(
        spark, folder,
        friendship_log=deliveries(spark, FRIENDSHIPS + ["-1|-1", "2010-02-04T05:00:00.000+0000|-1|-1"], 1000),
        post_log=deliveries(spark, POSTS, 2000),
        comment_log=deliveries(spark, COMMENTS + ["junk"], 3000),
        result_msgs=results,
    )


def test_top_posts_runner_round_trip(spark, folder, scratch):
    out = os.path.join(scratch, "top_posts")
    jobs.run_top_posts_job(spark, folder, out)
    text = spark.read.text(os.path.join(out, "text"))
    published = spark.read.json(os.path.join(out, "channels"))
    want = jobs.ranking_channel_lines(jobs.top_posts_job(spark, folder), "post_id", "comments")
    assert rows_of(text.select("channel", F.col("value").alias("line"))) == rows_of(want)
    assert rows_of(published.select("channel", F.col("body").alias("line"))) == rows_of(want)
    assert [r.line for r in spark.read.parquet(os.path.join(out, "comment", "outcome=rejected")).collect()] == ["junk"]
    with pytest.raises(AnalysisException):
        jobs.run_top_posts_job(spark, folder, out)
    jobs.run_top_posts_job(spark, folder, out, overwrite=True)


def test_histogram_and_all_time_runners(spark, folder, scratch):
    out = os.path.join(scratch, "hist")
    jobs.run_friendship_histogram_job(spark, folder, out)
    lines = {r.channel: r.value for r in spark.read.text(os.path.join(out, "text")).collect() if r.value.startswith("2010-02-04")}
    assert lines == {"query1_24h": "2010-02-04 , 1_0 , 1_10 , 2_11 , 1_12", "query1_7d": "2010-02-04 , 1_0 , 1_10 , 2_11 , 1_12"}
    out4 = os.path.join(scratch, "all_time")
    jobs.run_all_time_histogram_job(spark, folder, out4)
    assert [r.value for r in spark.read.text(os.path.join(out4, "text")).collect()] == ["(5,0)"]
    assert [r.body for r in spark.read.json(os.path.join(out4, "channels")).collect()] == ["5 , 0"]


def test_ingest_and_result_store_runners(spark, folder, scratch):
    out = os.path.join(scratch, "ingest")
    jobs.run_feed_ingest_job(spark, folder, out)
    assert spark.read.parquet(os.path.join(out, "comment", "outcome=accepted")).count() == len(COMMENTS)
    rejects = spark.read.parquet(os.path.join(out, "friendship", "outcome=rejected")).collect()
    assert [r.line for r in rejects] == ["-1|-1"]
    totals = {r.feed: r for r in feed_queries.feed_ingest_totals(spark, folder).collect()}
    assert totals["friendship"].markers == 1 and totals["comment"].rejected == 1
    store = os.path.join(scratch, "store")
    jobs.run_result_store_job(spark, folder, store)
    docs = spark.read.json(os.path.join(store, "documents")).collect()
    assert [(r.channel, r.Start, r.Values) for r in docs] == [("query2_1d", "2010-02-04T00:00:00 ", "101 , 3")]
    assert [r.delivery_id for r in spark.read.parquet(os.path.join(store, "malformed")).collect()] == [2]


def test_all_channels_runner(spark, folder, scratch):
    out = os.path.join(scratch, "all")
    jobs.run_all_channels_report(spark, folder, out)
    text = spark.read.text(os.path.join(out, "text")).select("channel", F.col("value").alias("line"))
    assert rows_of(text) == rows_of(jobs.all_channels_report(spark, folder))
    assert {r.channel for r in spark.read.json(os.path.join(out, "channels")).collect()} >= {"query1_4ever", "query2_1h"}


RUNS = {
    "top_posts_job": ["comment", "rankings", "text", "channels"],
    "top_users_job": ["friendship", "post", "comment", "rankings", "text", "channels"],
    "friendship_histogram_job": ["friendship", "histograms", "text", "channels"],
    "all_time_histogram_job": ["friendship", "snapshots", "text", "channels"],
    "all_channels_report": ["friendship", "post", "comment", "lines", "text", "channels"],
    "result_store_job": ["documents", "malformed"],
    "feed_ingest_job": ["friendship", "post", "comment"],
    "ingest_comments": ["comment"],
}


@pytest.mark.parametrize("name", RUNS)
def test_named_jobs_write_every_output(spark, folder, name):
    runs = os.path.join(require_checkpoint_root(spark).removeprefix("file:"), "runs")
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    assert BATCH_QUERIES[name](spark, folder).count() > 0
    (run,) = set(os.listdir(runs)) - before
    assert sorted(os.listdir(os.path.join(runs, run))) == sorted(RUNS[name])


def test_store_reads_what_the_jobs_publish(spark, folder, scratch):
    out = os.path.join(scratch, "all")
    lines = jobs.run_all_channels_report(spark, folder, out)
    published = spark.read.json(os.path.join(out, "channels"))
    documents = to_documents(published)
    windowed = lines.where("channel != 'query1_4ever'").count()
    assert documents.count() == documents.select("delivery_id").distinct().count() == windowed > 0
