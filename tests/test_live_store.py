"""Live jobs into the store across stops, with files of batches that were never committed."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from socialstream.operators import ingest as ing
from socialstream.operators.documents import to_documents
from socialstream.plans import jobs as batch_jobs
from socialstream.sinks.files import as_messages, read_documents
from socialstream.streaming import jobs
from socialstream.streaming.io import await_all, read_stream
from socialstream.streaming.live import live_results_store
from tests.golden_data import COMMENTS, FRIENDSHIPS, POSTS
from tests.helpers import deliveries, land, rows_of

# The last line of each queue closes all windows before it.
QUEUES = {
    "friendship": [*FRIENDSHIPS, "2100-01-01T00:00:00.000+0000|9|8"],
    "post": [*POSTS, "2100-01-01T00:00:00.000+0000|9|9|end of stream|end"],
    "comment": [*COMMENTS, "junk", "2100-01-01T00:00:00.000+0000|9|9|end of stream|end||9"],
}


def leave_behind(folder):
    """A copy of one data file, as a batch leaves it that was stopped before its commit."""
    data = sorted(glob.glob(f"{folder}/**/part-*", recursive=True))[0]
    shutil.copy(data, data.replace("part-", "part-9"))


def land_half(spark, landing, half):
    for queue, lines in QUEUES.items():
        cut = len(lines) // 2
        part = deliveries(spark, lines[:cut] if half == 0 else lines[cut:], 1 if half == 0 else 1 + cut)
        land(spark, part, f"{landing}/{queue}", half)


def test_uncommitted_files_are_not_read(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land_half(spark, landing, 0)
    await_all([jobs.ingest_stream(read_stream(spark, f"{landing}/comment"), "comment", f"{out}/typed", f"{out}/ck")])
    leave_behind(f"{out}/typed/comment/outcome=accepted")
    await_all(jobs.daily_counts_incremental(jobs.read_ingested(spark, f"{out}/typed", "comment"), f"{out}/counts", f"{out}/ck"))
    direct = [line for line in QUEUES["comment"][: len(QUEUES["comment"]) // 2] if line.split("|")[-2:][0] == ""]
    assert jobs.read_daily_counts(spark, f"{out}/counts").agg(F.sum("comments")).first()[0] == len(direct)


def test_live_store_equals_batch_across_stops(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))

    def run():
        live_results_store({queue: read_stream(spark, f"{landing}/{queue}") for queue in QUEUES}, out, checkpoint)

    land_half(spark, landing, 0)
    run()
    leave_behind(f"{out}/typed/comment/outcome=accepted")
    land_half(spark, landing, 1)
    # The jobs publish, then everything stops before the store has read it.
    await_all([jobs.ingest_stream(read_stream(spark, f"{landing}/{queue}"), queue, f"{out}/typed", f"{checkpoint}/typed") for queue in QUEUES])
    await_all(jobs.top_posts_stream(jobs.read_ingested(spark, f"{out}/typed", "comment"), f"{out}/top_posts", f"{checkpoint}/top_posts"))
    run()
    # A job repeats its last batch: the same messages come in new files.
    leave_behind(f"{out}/top_posts/channels")
    run()

    accepted = [ing.ingest(deliveries(spark, lines), queue) for queue, lines in QUEUES.items()]
    lines = batch_jobs.windowed_channel_lines(*(rows.where("year(ts) < 2090") for rows in accepted))
    want = rows_of(to_documents(as_messages(lines)), ["channel", "Start", "Values"])
    assert rows_of(read_documents(spark, f"{out}/store/documents"), ["channel", "Start", "Values"]) == want
    assert len(want) > 8
