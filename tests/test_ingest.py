"""Ingest rules on hand-written deliveries, including odd and made-up bad lines."""

import datetime as dt

from socialstream.operators import ingest as ing
from tests.helpers import deliveries

FRIENDSHIP_LINES = [
    "2026-01-05T10:00:00.000+0000|1|2",  # ok
    "2026-01-05T10:00:00.000+0000|-1|-1",  # marker
    "ts|user_id_1|user_id_2",  # header
    None,
    "2026-01-05T10:00:00.000+0000|1|2|3",  # fourth field
    "2026-01-05T10:00:00.000+0000|1|",  # truncated
    "2026-01-05T10:00:00.000+0000|1|2|",  # trailing separator: ok
    "2026-01-05T10:00:00.000+0000|1|2\r",  # trailing CR: ok
    "2026-01-05T10:00:00.000+0000|-1|2",  # half marker
    "2026-02-30T10:00:00.000+0000|1|2",  # impossible date
    "2026-01-05T10:00:00.000+0000|4|4",  # self friendship: ok
    "2026-01-05T10:00:00.000+0000| 1|2",
]


def test_friendships(spark):
    raw = deliveries(spark, FRIENDSHIP_LINES)
    parsed = ing.parse_friendships(raw)
    acc = {r.delivery_id: r for r in ing.accepted(parsed, ing.FRIENDSHIP_COLUMNS).collect()}
    assert sorted(acc) == [1, 2, 7, 8, 11]
    assert (acc[2].user_id_1, acc[2].user_id_2, acc[2].is_marker) == (-1, -1, True)
    assert (acc[1].user_id_1, acc[1].user_id_2, acc[1].is_marker) == (1, 2, False)
    assert acc[1].ts == dt.datetime(2026, 1, 5, 10, 0)
    rej = ing.rejected(parsed).collect()
    assert len(rej) + len(acc) == len(FRIENDSHIP_LINES)
    assert all(r.reason for r in rej)
    assert {r.delivery_id: r.line for r in rej}[4] is None


POST_LINES = [
    "2026-01-05T10:00:00.000+0000|100|1|hello, world|Ada",
    "2026-01-05T10:01:00.000+0000|101|2||Bo",  # empty post text
    "2026-01-05T10:02:00.000+0000|102|3|a|b|Cy",  # a '|' inside the text
    "2026-01-05T10:03:00.000+0000|103|4|text|",  # no author name
    "2026-01-05T10:04:00.000+0000|104|5|perché 漢字 🙂|  Di  ",
    "ts|post_id|user_id|post|user_name",
]


def test_posts(spark):
    parsed = ing.parse_posts(deliveries(spark, POST_LINES))
    acc = {r.delivery_id: r for r in ing.accepted(parsed, ing.POST_COLUMNS).collect()}
    assert sorted(acc) == [1, 2, 5]
    assert acc[2].post == ""
    assert acc[5].post == "perché 漢字 🙂" and acc[5].user_name == "  Di  "
    assert parsed.count() == len(POST_LINES)


COMMENT_LINES = [
    "2026-01-05T10:10:00.000+0000|200|2|nice|Bo||100",  # direct
    "2026-01-05T10:12:00.000+0000|202|1|thanks|Ada|200|",  # reply
    "2026-01-05T10:12:00.000+0000|203|1|thanks|Ada|200",  # reply without trailing '|'
    "2026-01-05T10:13:00.000+0000|204|4|both|Di|200|100",  # both parents
    "2026-01-05T10:14:00.000+0000|205|4|neither|Di||",  # no parent
    "2026-01-05T10:15:00.000+0000|206|4|a|b|Di||100",  # '|' in a direct comment
    "2026-01-05T10:16:00.000+0000|207|4|a|b|Di|200",  # '|' in a reply shifts fields
    "junk|208|4|x|Di||100",
]


def test_comments(spark):
    parsed = ing.parse_comments(deliveries(spark, COMMENT_LINES))
    acc = {r.delivery_id: r for r in ing.accepted(parsed, ing.COMMENT_COLUMNS).collect()}
    assert sorted(acc) == [1, 2, 3]
    assert (acc[1].comment_replied, acc[1].post_commented) == (None, 100)
    assert (acc[2].comment_replied, acc[2].post_commented) == (200, None)
    assert (acc[3].comment_replied, acc[3].post_commented) == (200, None)
    reasons = {r.delivery_id: r.reason for r in ing.rejected(parsed).collect()}
    assert set(reasons) == {4, 5, 6, 7, 8}
