"""All three jobs live, from the input queues to the document store.

Three stages of streams follow each other, and each reads only what the one before has written:

1. every queue is parsed once into accepted and quarantined rows;
2. the histogram and ranking jobs publish the line of each closed window on its channel;
3. the store turns published messages into documents, one collection per channel.

Each stage counts once whatever stops in between.  The first and the last write through Spark's file
sink, whose log names the files of committed batches.  A job that repeats a batch after a stop
publishes the same messages with the same delivery numbers, and the store takes each number once;
it remembers one number per published window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from socialstream.operators.activity import union_activity
from socialstream.operators.friendships import PAIRS_CANONICAL
from socialstream.operators.ranking import TIES_KEEP
from socialstream.streaming import jobs
from socialstream.streaming.io import JSON, Format, await_all, read_published

JOBS = ("friendship_histogram", "top_posts", "top_users")


def live_results_store(
    queues: Mapping[str, DataFrame],
    out: str,
    checkpoint: str,
    delay: str = jobs.DEFAULT_DELAY,
    trigger: dict | None = None,
    pairs: str = PAIRS_CANONICAL,
    ties: str = TIES_KEEP,
    messages: Format = JSON,
    documents: Format = JSON,
) -> list[StreamingQuery]:
    """Run the jobs on streams of raw deliveries, ``friendship``, ``post`` and ``comment``.

    With a ``trigger`` all streams run side by side until they are stopped.  Without one, each stage
    takes what there is and ends before the next begins; call again for what has landed since.
    Documents are written below ``out/store/documents``, malformed messages beside them, and
    rejected input lines below ``out/typed/<queue>/outcome=rejected``.
    """
    spark = next(iter(queues.values())).sparkSession
    typed = lambda queue: jobs.read_ingested(spark, f"{out}/typed", queue)
    place = lambda name: (f"{out}/{name}", f"{checkpoint}/{name}")

    def ingest() -> list[StreamingQuery]:
        return [jobs.ingest_stream(lines, queue, *place("typed"), trigger) for queue, lines in queues.items()]

    def publish() -> list[StreamingQuery]:
        shared = {"delay": delay, "trigger": trigger, "messages": messages}
        return [
            *jobs.friendship_histogram_stream(typed("friendship"), *place("friendship_histogram"), pairs=pairs, **shared),
            *jobs.top_posts_stream(typed("comment"), *place("top_posts"), ties=ties, **shared),
            *jobs.top_users_stream(typed("friendship"), typed("post"), typed("comment"), *place("top_users"), ties=ties, **shared),
        ]

    def store() -> list[StreamingQuery]:
        published = union_activity(*(read_published(spark, f"{out}/{job}/channels", fmt=messages) for job in JOBS))
        return jobs.result_store_stream(published.dropDuplicates(["channel", "delivery_id"]), *place("store"), trigger, documents)

    started = []
    for stage in (ingest, publish, store):
        queries = stage()
        if trigger is None:
            await_all(queries)
        started += queries
    return started
