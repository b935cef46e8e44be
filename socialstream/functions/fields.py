"""Column expressions for the pipe-separated wire format.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is 1 to 18 ASCII digits (so it always fits a signed 64-bit integer).
ID_PATTERN = r"^[0-9]{1,18}\z"
# The first 19 characters of a time field: yyyy-MM-ddTHH:mm:ss.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The control marker of the friendship queue carries this value in both id fields.
MARKER_ID = "-1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """Drop one trailing carriage return.

    Byte-level ``endswith`` and ``substr`` instead of a regular expression:
    no conversion of every line to a Java string and back.
    """
    c = _col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """Split a message body into its fields.

    One trailing carriage return is dropped, the text is split on ``|``
    keeping empty fields, and trailing empty fields are dropped (the way
    ``String.split`` treats them): trimming trailing ``|`` before the split
    does exactly that.  A null line gives a null array.
    """
    body = F.rtrim(strip_carriage_return(line), F.lit("|"))
    return F.split(body, r"\|", -1)


def field(fields: Column | str, index: int) -> Column:
    """The field at 0-based ``index``, null when the line is shorter."""
    return F.get(_col(fields), index)


def is_valid_id(text: Column | str) -> Column:
    """True when ``text`` is 1 to 18 ASCII digits (null stays null)."""
    return _col(text).rlike(ID_PATTERN)


def parse_id(text: Column | str) -> Column:
    """The id as bigint, null unless it is 1 to 18 ASCII digits."""
    c = _col(text)
    return F.when(is_valid_id(c), c.try_cast("long"))


def event_time(text: Column | str) -> Column:
    """Event time of a time field, null when it is not a real date-time.

    Only the first 19 characters count: the wall clock written there is read
    as UTC to whole seconds, and any fraction or offset after it is ignored
    (``2026-01-05T16:35:50.015+0200`` gives 16:35:50 UTC).  Impossible dates
    such as February 30 or month 13 give null.  The explicit ``Z`` makes the
    result independent of the session time zone.
    """
    head = F.substring(_col(text), 1, 19)
    return F.when(head.rlike(DATETIME_PATTERN), F.concat(head, F.lit("Z")).try_cast("timestamp"))


def hour_slot(ts: Column | str) -> Column:
    """Hour of the day (0-23) of an event time, in UTC whatever the session zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def window_start(ts: Column | str, seconds: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` containing ``ts``.

    Windows start at 1970-01-01 00:00 UTC, so day windows start at midnight
    UTC and 7-day windows on Thursdays, exactly like ``F.window``.
    """
    micros = F.unix_micros(_col(ts))
    length = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, length))
