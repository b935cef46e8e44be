"""User influence against a dense solution."""

import random

import numpy as np
import pytest

from socialstream.operators.influence import answer_edges, influence
from socialstream.plans.inputs import accepted_feed
from tests.helpers import deliveries, write_tables

EDGES = "source bigint, target bigint, answers bigint"


def dense(edges):
    users = sorted({u for a, b, _ in edges for u in (a, b)})
    place = {u: i for i, u in enumerate(users)}
    flow = np.zeros((len(users), len(users)))
    for a, b, n in edges:
        flow[place[b], place[a]] += n
    sent = flow.sum(axis=0)
    flow = np.where(sent > 0, flow / np.maximum(sent, 1), 1 / len(users))
    exact = np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15 / len(users)))
    return dict(zip(users, exact))


def random_graph(n, m, seed):
    rng = random.Random(seed)
    pairs = {(rng.randrange(n), int(n * rng.random() ** 3)) for _ in range(m)}
    return [(a, b, rng.randrange(1, 5)) for a, b in sorted(pairs) if a != b]


@pytest.mark.parametrize(
    "edges",
    [
        random_graph(60, 150, 1),
        [(i, i + 1, 1) for i in range(12)],  # a chain
        [(0, i, 1) for i in range(1, 9)] + [(i, 0, 1) for i in range(1, 9)],  # steps swing between hub and leaves
    ],
)
def test_influence_equals_dense_solution(spark, edges):
    exact = dense(edges)
    found = {r["user_id"]: r for r in influence(spark.createDataFrame(edges, EDGES)).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[u]["influence"] / exact[u] - 1) < 0.003 for u in exact)
    assert sum(r["influence"] for r in found.values()) == pytest.approx(1, abs=0.003)
    assert all(found[u]["answers"] == sum(n for _, b, n in edges if b == u) for u in exact)


def test_scores_are_not_broadcast(spark, monkeypatch):
    plans = []

    def kept(rows):
        saved = rows.checkpoint()
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return saved

    monkeypatch.setattr("socialstream.operators.influence.cut_lineage", kept)
    influence(spark.createDataFrame(random_graph(60, 150, 1), EDGES)).collect()
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan.split("Initial Plan")[0] for plan in plans)


def test_no_answers(spark):
    assert influence(spark.createDataFrame([], EDGES)).count() == 0


def test_edges_follow_first_delivery_and_leave_out_own_and_unknown_texts(spark, scratch):
    at = "2026-01-05T10:00:00.000+0000"
    post = deliveries(spark, [f"{at}|100|1|text|ann", f"{at}|100|2|text again|bob"])
    comment = deliveries(spark, [
        f"{at}|500|3|c|cy||100", f"{at}|500|3|c|cy||100", f"{at}|501|1|own|ann||100", f"{at}|502|1|r|ann|500|", f"{at}|503|4|?|dee|999|", f"{at}|504|4|?|dee||999",
    ])
    folder = write_tables(spark, scratch, post_log=post, comment_log=comment)
    edges = answer_edges(accepted_feed(spark, folder, "post"), accepted_feed(spark, folder, "comment"))
    assert sorted(map(tuple, edges.collect())) == [(1, 3, 1), (3, 1, 2)]
