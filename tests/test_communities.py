"""Station communities against a plain one-by-one search and every single move."""

from collections import defaultdict

import numpy as np
import pytest

from velozone.operators.communities import communities
from velozone.plans import catalog


def matrix(pairs):
    names = sorted({n for a, b, _ in pairs if a != b for n in (a, b)})
    at = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, n in pairs:
        if a != b:
            w[at[a], at[b]] += n
            w[at[b], at[a]] += n
    return names, w


def modularity(w, group):
    same = group[:, None] == group[None, :]
    k = w.sum(1)
    return (w * same).sum() / k.sum() - sum((k[group == g].sum() / k.sum()) ** 2 for g in set(group))


def gains(w, group):
    """What each node adds to the modularity in each group, less what it adds where it is."""
    k, m = w.sum(1), w.sum() / 2
    member = np.zeros((len(w), len(w) + 1))  # the last group is empty
    member[np.arange(len(w)), group] = 1
    total = (k @ member)[None, :] - member * k[:, None]
    worth = w @ member / m - k[:, None] * total / (2 * m * m)
    return worth - worth[np.arange(len(w)), group][:, None]


def plain_search(w):
    """Move one node at a time, then merge pairs of groups, while either gains."""
    group = np.arange(len(w))
    while True:
        gain = gains(w, group)
        node, to = np.unravel_index(gain.argmax(), gain.shape)
        if gain[node, to] > 1e-10:
            group[node] = to if to < len(w) else min(set(range(len(w))) - set(group))
            continue
        k, m = w.sum(1), w.sum() / 2
        member = (group[:, None] == np.arange(len(w))[None, :]).astype(float)
        merge = member.T @ w @ member / m - np.outer(k @ member, k @ member) / (2 * m * m)
        np.fill_diagonal(merge, 0)
        a, b = np.unravel_index(merge.argmax(), merge.shape)
        if merge[a, b] <= 1e-10:
            return group
        group[group == a] = b


def check(pairs, rows):
    names, w = matrix(pairs)
    got = {r[0]: r for r in rows}
    assert sorted(got) == names and len(rows) == len(names)
    members = defaultdict(list)
    for n in names:
        members[got[n].community].append(n)
    assert all(c == min(ns) and all(got[n]["size"] == len(ns) for n in ns) for c, ns in members.items())
    group = np.array([names.index(got[n].community) for n in names])
    inner = (w * (group[:, None] == group[None, :])).sum(1) / w.sum(1)
    assert np.allclose([got[n].inner_share for n in names], inner)
    assert gains(w, group).max() <= 1e-9
    found, plain = modularity(w, group), modularity(w, plain_search(w))
    assert found >= 0.95 * plain, (found, plain)
    return members


def test_made_up_graphs(spark):
    rng = np.random.default_rng(4)
    blocks = [(int(a), int(b), 9 if a % 4 == b % 4 else 1) for a, b in rng.integers(0, 40, (400, 2))]
    links = blocks + [(100, 100, 50), (200, 201, 3), (201, 200, 1)]
    got = communities(spark.createDataFrame(links, "a int, b int, weight long")).collect()
    members = check(links, got)
    assert sorted(map(len, members.values())) == [2, 10, 10, 10, 10]
    assert communities(spark.createDataFrame([(1, 1, 5)], "a int, b int, weight long")).collect() == []


def test_no_table_passes_through_the_driver(spark):
    links = spark.createDataFrame([(i, j, 9 if i % 2 == j % 2 else 1) for i in range(6) for j in range(i)], "a int, b int, weight long")
    most = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast now fails
    try:
        got = {r["node"]: r["community"] for r in communities(links).collect()}
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", most)
    assert got == {i: i % 2 for i in range(6)}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stations(spark, request, which):
    tables = request.getfixturevalue(which)
    flows = catalog.station_od_flows(spark, tables).toPandas().dropna()
    pairs = list(flows[["start_id", "end_id", "rides"]].itertuples(index=False, name=None))
    check(pairs, catalog.station_communities(spark, tables).collect())
