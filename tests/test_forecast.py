"""Next-day forecasts against a brute-force computation, and held-out accuracy."""

import calendar
import datetime as dt
import os

from pyspark.sql import functions as F

from socialstream.operators.activity import direct_comments
from socialstream.operators.forecast import next_day_forecast
from socialstream.plans import inputs

D0 = dt.datetime(2026, 1, 5)


def brute_force(comments, posts):
    """comments: (ts, post_id); posts: {post_id: ts}; times are naive UTC."""

    def hour(t):
        return calendar.timegm(t.timetuple()) // 3600

    created = {}
    for ts, p in comments:
        created[p] = min(created.get(p, ts), ts)
    created.update({p: t for p, t in posts.items() if p in created})
    created_hour = {p: hour(t) for p, t in created.items()}
    ages = [max(hour(ts) - created_hour[p], 0) for ts, p in comments]

    def share(age):
        return sum(a <= age for a in ages) / len(ages)

    days = {}
    for ts, p in comments:
        day = hour(ts) // 24
        days.setdefault(p, {}).setdefault(day, 0)
        days[p][day] += 1
    last = max(d for per in days.values() for d in per)
    out = {}
    for p, per in days.items():
        for day, n in per.items():
            so_far = sum(c for d, c in per.items() if d <= day)
            age = (day + 1) * 24 - 1 - created_hour[p]
            now, later = share(max(age, 0)), share(max(age + 24, 0))
            total = so_far / now if now > 0 else so_far
            actual = per.get(day + 1, 0) if day < last else None
            out[(p, dt.datetime(1970, 1, 1) + dt.timedelta(days=day))] = (n, total * (later - now), actual)
    return out


def test_against_brute_force(spark):
    comments = [(D0 + dt.timedelta(hours=h), p) for p, hs in {
        10: [1, 2, 5, 20, 30, 31, 50, 80], 11: [23, 25], 12: [100, 101, 130, 170, 3000]}.items() for h in hs]
    posts = {10: D0, 11: D0 + dt.timedelta(hours=22), 99: D0}  # post 12 never seen
    cdf = spark.createDataFrame(
        [(i, ts, i, 1, p) for i, (ts, p) in enumerate(comments)],
        "delivery_id bigint, ts timestamp, comment_id bigint, user_id bigint, post_id bigint",
    )
    pdf = spark.createDataFrame([(p, ts) for p, ts in posts.items()], "post_id bigint, ts timestamp")
    got = {(r.post_id, r.window_start): (r.comments, r.forecast_next_day, r.actual_next_day)
           for r in next_day_forecast(cdf, pdf).collect()}
    want = brute_force(comments, posts)
    assert set(got) == set(want)
    for key, (n, f, a) in want.items():
        assert got[key][0] == n and abs(got[key][1] - f) < 1e-9 and got[key][2] == a


def test_steady_post_keeps_its_forecast_for_months(spark):
    """One comment a day for 120 days: the next day is always forecast near one."""
    rows = [(i, D0 + dt.timedelta(days=i, hours=1), i, 1, 5) for i in range(120)]
    comments = spark.createDataFrame(rows, "delivery_id bigint, ts timestamp, comment_id bigint, user_id bigint, post_id bigint")
    posts = spark.createDataFrame([(5, D0)], "post_id bigint, ts timestamp")
    got = next_day_forecast(comments, posts).sort("window_start").collect()
    assert all(abs(r.forecast_next_day - 1) < 1e-6 for r in got[:-1])


def test_beats_zero_forecast_on_held_out_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cutoff = dt.datetime(2026, 1, 26)
    direct = direct_comments(inputs.comments(spark, folder))
    rows = (
        next_day_forecast(direct, inputs.posts(spark, folder), fit_until=cutoff)
        .where((F.col("window_start") >= F.lit(cutoff)) & F.col("actual_next_day").isNotNull())
        .collect()
    )
    err = sum(abs(r.forecast_next_day - r.actual_next_day) for r in rows)
    zero = sum(abs(r.actual_next_day) for r in rows)
    assert rows and err < 0.9 * zero


def test_lifetime_curve_against_brute_force(spark, data_root):
    from socialstream.plans import sketch_queries

    folder = os.path.join(data_root, "sf0.01")
    direct = [(r.ts, r.post_id) for r in direct_comments(inputs.comments(spark, folder)).collect()]
    posts = {}
    for r in inputs.posts(spark, folder).collect():
        posts[r.post_id] = min(posts.get(r.post_id, r.ts), r.ts)

    def hour(t):
        return calendar.timegm(t.timetuple()) // 3600

    created = {}
    for ts, p in direct:
        created[p] = min(created.get(p, ts), ts)
    created.update({p: t for p, t in posts.items() if p in created})
    ages = [max(hour(ts) - hour(created[p]), 0) for ts, p in direct]
    counts = [ages.count(h) for h in range(max(ages) + 1)]
    got = {r.hour: (r.comments, r.share) for r in sketch_queries.post_lifetime_curve(spark, folder).collect()}
    run = 0
    for h, n in enumerate(counts):
        run += n
        assert got[h][0] == n and abs(got[h][1] - run / len(direct)) < 1e-9
