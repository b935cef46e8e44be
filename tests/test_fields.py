"""Wire-format parsing on hand-written odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from socialstream.functions.fields import event_time, hour_slot, parse_id, split_fields, window_start

TIMES = [
    ("2026-01-05T10:35:50.015+0000", dt.datetime(2026, 1, 5, 10, 35, 50)),
    ("2026-01-05T16:35:50.015+0200", dt.datetime(2026, 1, 5, 16, 35, 50)),  # offset ignored
    ("2026-01-05T16:35:50Z", dt.datetime(2026, 1, 5, 16, 35, 50)),
    ("2026-01-05T16:35:50", dt.datetime(2026, 1, 5, 16, 35, 50)),  # no fraction
    ("2026-02-30T10:00:00.000+0000", None),  # impossible date
    ("2026-13-05T10:00:00.000+0000", None),  # month 13
    ("2026-01-05T24:00:00.000+0000", None),
    ("2026/01/07 10:00:00", None),
    ("1767609350", None),  # epoch digits
    ("junk", None),
    ("", None),
    (None, None),
]


def test_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "f string")
    got = [r[0] for r in df.select(event_time("f")).collect()]
    assert got == [want for _, want in TIMES]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-01-05T10:35:50.015+0000",)], "f string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        secs = df.select(F.unix_seconds(event_time("f"))).first()[0]
        slot = df.select(hour_slot(event_time("f"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == 1767609350
    assert slot == 10


@pytest.mark.parametrize(
    "text,want",
    [("123", 123), ("000123", 123), ("123456789012345678", 123456789012345678), ("1234567890123456789", None),
     (" 123", None), ("123.0", None), ("u123", None), ("123x", None), ("１２３", None), ("-1", None), ("", None),
     ("123\n", None)],
)
def test_parse_id(spark, text, want):
    df = spark.createDataFrame([(text,)], "f string")
    assert df.select(parse_id("f")).first()[0] == want


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a|b|c", ["a", "b", "c"]),
        ("a|b|c|", ["a", "b", "c"]),  # trailing separator
        ("a|b||", ["a", "b"]),  # trailing empty fields dropped
        ("a||c", ["a", "", "c"]),  # inner empty field kept
        ("a|b|c\r", ["a", "b", "c"]),  # one trailing carriage return dropped
        ("a|b|\r", ["a", "b"]),
        ("a|b\r\r", ["a", "b\r"]),  # only one
        ("a|b\r\n", ["a", "b\r\n"]),  # not a trailing CR
    ],
)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line")).first()[0] == fields


def test_windows_are_epoch_aligned(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 10, 10, 30),)], "ts timestamp")
    row = df.select(window_start("ts", 3600), window_start("ts", 86400), window_start("ts", 7 * 86400)).first()
    assert row[0] == dt.datetime(2026, 1, 10, 10, 0)
    assert row[1] == dt.datetime(2026, 1, 10, 0, 0)
    assert row[2] == dt.datetime(2026, 1, 8, 0, 0)  # weeks start on Thursday
    assert row[2].weekday() == 3
