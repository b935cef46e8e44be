"""Live notifications and sessions across stops, against plain versions over the same lines.

All lines are made up for the tests.
"""

import datetime as dt
import random

from socialstream.operators import ingest as ing
from socialstream.operators.activity import user_actions
from socialstream.operators.sessions import user_sessions
from socialstream.streaming.io import await_all, read_stream, start
from socialstream.streaming.jobs import ingest_stream, read_ingested
from socialstream.streaming.live_activity import author_notifications_stream, online_users, user_sessions_stream
from tests.helpers import T0, deliveries, land, rows_of

FAR = "2100-01-01T00:00:00.000+0000"


def stamp(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000+0000")


def run_in_parts(spark, scratch, queues, run, parts=3):
    for i in range(parts):
        for queue, lines in queues.items():
            size = -(-len(lines) // parts)
            land(spark, deliveries(spark, lines[i * size : (i + 1) * size], 1 + i * size), f"{scratch}/{queue}", i)
        await_all(run({queue: read_stream(spark, f"{scratch}/{queue}") for queue in queues}))


def test_notifications_equal_plain_join(spark, scratch):
    rng = random.Random(3)
    posts = [(rng.randrange(150_000), rng.randrange(6), rng.randrange(4)) for _ in range(12)]
    comments = [(rng.randrange(170_000), 100 + i, rng.randrange(4), rng.randrange(7)) for i in range(60)]
    comments += [(posts[0][0], 500, 9, posts[0][1]), (posts[0][0] + 86_400, 501, 9, posts[0][1]), comments[0]]
    queues = {
        "post": [f"{stamp(t)}|{p}|{u}|text|ann" for t, p, u in posts] + [f"{FAR}|1|1|end|end"],
        "comment": [f"{stamp(t)}|{c}|{u}|text|bob||{p}" for t, c, u, p in comments] + [f"{FAR}|1|1|end|end||1"],
    }
    started = []

    def run(lines):
        started[:] = author_notifications_stream(lines["post"], lines["comment"], f"{scratch}/out", f"{scratch}/ck", splits=3)
        return started

    run_in_parts(spark, scratch, queues, run)
    found = spark.read.parquet(f"{scratch}/out/notifications")
    want = {(a, p, c, u, T0 + dt.timedelta(seconds=t)) for t, c, u, q in comments for s, p, a in posts if p == q and a != u and 0 <= t - s <= 86_400}
    assert rows_of(found) == sorted(want, key=repr) and len(want) > 20
    kept = [p["stateOperators"] for p in started[-1].recentProgress if p["stateOperators"]][-1]
    assert sum(operator["numRowsTotal"] for operator in kept) <= 3 + 1  # only the closing lines wait


def test_sessions_merge_over_late_lines(spark, scratch):
    rng = random.Random(8)
    times = [t * 3600 + rng.choice([0, 600, 1799, 1800]) for t in range(40) for _ in range(2)]
    rng.shuffle(times)
    # A late line at 1800 joins the sessions that end at 0 and start at 3600.
    queues = {
        "friendship": [f"{stamp(t)}|{rng.randrange(3)}|9" for t in times[:40]] + [f"{stamp(0)}|7|8", f"{stamp(3600)}|7|8", f"{stamp(1800)}|7|8", f"{FAR}|1|2"],
        "post": [f"{stamp(t)}|5|{rng.randrange(3)}|text|ann" for t in times[40:60]] + [f"{FAR}|1|1|end|end"],
        "comment": [f"{stamp(t)}|6|{rng.randrange(3)}|text|bob||5" for t in times[60:]] + [f"{FAR}|1|1|end|end||1"],
    }
    run_in_parts(spark, scratch, queues, lambda q: user_sessions_stream(q["friendship"], q["post"], q["comment"], f"{scratch}/out", f"{scratch}/ck"))
    actions = user_actions(*(ing.ingest(deliveries(spark, lines), queue) for queue, lines in queues.items())).where("year(ts) < 2090")
    want = rows_of(user_sessions(actions))
    assert rows_of(spark.read.parquet(f"{scratch}/out/sessions")) == want
    assert (7, T0, T0 + dt.timedelta(hours=1), 3, 0, 0) in want
    minutes = {}
    for _, first, last, *_ in want:
        for m in range(int(first.timestamp()) // 60, int(last.timestamp()) // 60 + 1):
            minutes[m] = minutes.get(m, 0) + 1
    assert {int(r["minute_start"].timestamp()) // 60: r["online_users"] for r in online_users(spark, f"{scratch}/out").collect()} == minutes


def test_one_batch_takes_all_ingested_files(spark, scratch):
    """The files of one ingest batch have no order, so none may be left for a later batch."""
    for i in range(3):
        land(spark, deliveries(spark, [f"{stamp(60 * i)}|{i}|1|text|ann"], start_id=i + 1), f"{scratch}/post", i)
    await_all([ingest_stream(read_stream(spark, f"{scratch}/post", files_per_trigger=None), "post", f"{scratch}/typed", f"{scratch}/ck")])
    sizes = []
    await_all([start(read_ingested(spark, f"{scratch}/typed", "post"), f"{scratch}/ck", "read", foreach_batch=lambda rows, _: sizes.append(rows.count()))])
    assert sizes == [3]
