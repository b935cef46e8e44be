"""Channel reconciliation against a brute-force comparison in Python."""

import os

from socialstream.operators.documents import SUBSCRIBED_CHANNELS
from socialstream.plans import jobs
from socialstream.sources.feeds import read_results


def label(text):
    return text.split(",", 1)[0].rstrip(" ")


def test_against_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    computed = {}
    for r in jobs.all_channels_report(spark, folder).collect():
        if r.channel != "query1_4ever":
            computed[(r.channel, label(r.line))] = r.line
    published = {}
    for r in read_results(spark, folder).collect():
        if r.channel in SUBSCRIBED_CHANNELS and r.body is not None:
            body = r.body
            while body and body[-1] in " \r\n":
                body = body[:-1]
            published.setdefault((r.channel, label(r.body)), []).append(body)
    want = {}
    for key in set(computed) | set(published):
        bodies = published.get(key, [])
        if key not in computed:
            status = "not_computed"
        elif not bodies:
            status = "not_published"
        elif computed[key] in bodies:
            status = "match"
        else:
            status = "differs"
        want[key] = (len(bodies), status)
    got = {(r.channel, r.window_label): (r.messages, r.status) for r in jobs.channel_reconciliation(spark, folder).collect()}
    assert got == want
