"""Smaller library pieces: merging latest versions, the text reader, the command line."""

import os
import random

from socialstream.__main__ import main
from socialstream.operators.profiles import latest_versions, merge_latest
from socialstream.sources.feeds import read_lines
from tests.helpers import T0, rows_of

VALUES = ["user_id", "post", "user_name"]


def test_merge_latest_any_batch_split(spark):
    import datetime as dt

    rng = random.Random(4)
    rows = [(i, T0 + dt.timedelta(minutes=rng.randint(0, 30)), T0 + dt.timedelta(seconds=rng.randint(0, 5)),
             rng.randint(1, 8), rng.randint(1, 3), f"text {i}", "name") for i in range(200)]
    schema = "delivery_id bigint, ts timestamp, received_at timestamp, post_id bigint, user_id bigint, post string, user_name string"
    whole = latest_versions(spark.createDataFrame(rows, schema), "post_id", VALUES)
    rng.shuffle(rows)
    stored = None
    for start in range(0, 200, 37):
        batch = latest_versions(spark.createDataFrame(rows[start:start + 37], schema), "post_id", VALUES)
        stored = batch if stored is None else merge_latest(stored, batch, "post_id", VALUES)
    assert rows_of(stored) == rows_of(whole)


def test_read_lines_keeps_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")  # made-up lines
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a|b|c\nperché|漢字\n\nlast")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a|b|c", "perché|漢字", "", "last"]


def test_command_line_lists_queries(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_posts_daily" in names and "friendship_hours_weekly" in names


def test_command_line_runs_a_job(spark, scratch, data_root):
    out = os.path.join(scratch, "job")
    assert main(["--job", "top_posts", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    channels = {r.channel for r in spark.read.text(os.path.join(out, "text")).collect()}
    assert channels == {"query2_1h", "query2_1d", "query2_1w"}
