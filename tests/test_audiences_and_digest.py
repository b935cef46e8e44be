"""Related posts and missed answers, against plain versions on small made-up rows."""

import random
from socialstream.operators.digest import return_digest


def test_missed_answers_lie_between_sessions(spark):
    at = lambda text: f"2026-01-{text}:00"
    sessions = [(1, "05 10:00", "05 11:00"), (1, "05 15:00", "05 15:00"), (1, "08 09:00", "08 09:30"), (2, "05 10:00", "05 10:00")]
    sessions = spark.createDataFrame([(u, at(a), at(b)) for u, a, b in sessions], "user_id bigint, a string, b string").selectExpr(
        "user_id", "timestamp(a) session_start", "timestamp(b) session_end")
    posts = spark.createDataFrame([(1, 100, 1), (2, 100, 9)], "delivery_id bigint, post_id bigint, user_id bigint")
    comments = [
        (1, "05 11:00", 1, 2, None, 100),  # exactly when the session ends: seen
        (2, "05 12:00", 2, 2, None, 100),
        (3, "05 12:00", 2, 2, None, 100),  # delivered again
        (4, "05 15:00", 3, 3, None, 100),  # exactly when the user is back: missed
        (5, "07 00:00", 4, 1, None, 100),  # by the author
        (6, "07 12:00", 5, 2, 4, None),
        (7, "07 13:00", 6, 2, 4, None),
        (8, "07 13:00", 7, 2, None, 999),  # unknown post
        (9, "09 13:00", 8, 2, None, 100),  # after the last session
    ]
    comments = spark.createDataFrame([(d, at(t), *rest) for d, t, *rest in comments], "delivery_id bigint, t string, comment_id bigint, user_id bigint, comment_replied bigint, post_commented bigint")
    rows = return_digest(sessions, posts, comments.selectExpr("*", "timestamp(t) ts")).collect()
    assert sorted((r["user_id"], str(r["away_from"])[8:16], str(r["back_at"])[8:16], r["answers"], r["people"]) for r in rows) == [
        (1, "05 11:00", "05 15:00", 2, 2), (1, "05 15:00", "08 09:00", 2, 1)]
