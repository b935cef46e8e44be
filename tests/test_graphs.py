"""Thread roots and connected components against brute-force walks."""

import random

from socialstream.operators.components import connected_components
from socialstream.operators.threads import resolve_roots


def brute_roots(parents):
    out = {}
    for cid in parents:
        seen, cur, depth = set(), cid, 0
        while True:
            if cur not in parents or cur in seen:
                out[cid] = (None, None)
                break
            seen.add(cur)
            parent, post = parents[cur]
            if post is not None:
                out[cid] = (post, depth)
                break
            cur, depth = parent, depth + 1
    return out


def run_roots(spark, parents):
    df = spark.createDataFrame(
        [(c, p, q) for c, (p, q) in parents.items()], "comment_id bigint, parent_comment bigint, post_id bigint"
    )
    return {r.comment_id: (r.root_post_id, r.depth) for r in resolve_roots(df).collect()}


def test_chains_loops_and_dangling(spark):
    parents = {1: (None, 100), 2: (1, None), 3: (2, None), 4: (99, None), 5: (4, None), 6: (7, None), 7: (6, None), 8: (6, None)}
    parents.update({1000 + i: (999 + i if i else 1, None) for i in range(200)})  # a chain 200 deep
    got = run_roots(spark, parents)
    assert got == brute_roots(parents)
    assert got[3] == (100, 2) and got[4] == (None, None) and got[8] == (None, None)
    assert got[1199] == (100, 200)


def test_random_forest(spark):
    rng = random.Random(3)
    parents = {}
    for cid in range(1, 600):
        r = rng.random()
        if r < 0.2:
            parents[cid] = (None, 1000 + rng.randint(0, 20))
        elif r < 0.95:
            parents[cid] = (rng.randint(1, 700), None)  # may dangle or loop
        else:
            parents[cid] = (cid, None)  # replies to itself
    assert run_roots(spark, parents) == brute_roots(parents)


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_random(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(260)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]  # a long path
    edges += [(5000, 5000)]  # a vertex with only a self friendship
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.vertex: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == brute_components(edges)
