"""Connected households against a brute-force union-find on small made-up links."""

import random

from basketry.llm.staging import Staging
from basketry.operators.households import connected_components, customer_identity_components
from basketry.sources import schemas


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    return find


def brute_force(card_rows, line_rows):
    edges = [(("C", k[1:]), ("I", i)) for k, i in card_rows if i is not None]
    edges += [(("S", s), ("C", c)) for s, c in line_rows if c is not None and s is not None and s not in (1, -1)]
    find = union_find(edges)
    ids = {i for k, i in card_rows if i is not None}
    groups = {}
    for i in ids:
        groups.setdefault(find(("I", i)), []).append(i)
    return {i: (min(groups[find(("I", i))]), len(groups[find(("I", i))])) for i in ids}


def test_components_match_union_find(spark):
    # Made-up card links and shopper swipes forming chains, a star and loners.
    card_rows = [("C1", 10), ("L1", 11), ("C2", 11), ("C3", 12), ("K4", 13), ("C5", 14), ("C6", None), ("C7", 15)]
    card_rows += [(f"C{100 + i}", 200 + i) for i in range(12)]
    line_rows = [(501, "3"), (501, "4"), (502, "5"), (1, "7"), (-1, "5"), (None, "7")]
    line_rows += [(600 + i, f"{100 + i}") for i in range(12)] + [(600 + i, f"{101 + i}") for i in range(11)]
    cards = spark.createDataFrame(card_rows, schemas.CARD_LINKS)
    cols = schemas.TXN_LINES.fieldNames()
    lines = spark.createDataFrame(
        [tuple({"CUSTOMER_SK": s, "CUSTOMER_CARD_SK": c}.get(n) for n in cols) for s, c in line_rows],
        schemas.TXN_LINES,
    )
    got = {r.CUSTOMER_CARD_ID: (r.HOUSEHOLD_ID, r.IDS_IN_HOUSEHOLD) for r in customer_identity_components(cards, lines).collect()}
    assert got == brute_force(card_rows, line_rows)
    assert got[215 - 4] == (200, 12)


def test_long_chains_take_few_rounds_and_small_plans(spark, monkeypatch):
    # Made-up nodes in random order, each linked to the next.
    nodes = list(range(2000))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in zip(nodes, nodes[1:])], "src string, dst string")
    sizes = []
    store = Staging.store

    def measured(staging, df, name):
        stored = store(staging, df, name)
        sizes.append(int(stored._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        return stored

    monkeypatch.setattr(Staging, "store", measured)
    labels = connected_components(edges)
    assert labels.count() == 2000
    assert {r.label for r in labels.select("label").distinct().collect()} == {"0"}
    assert 0 < len(sizes) <= 16
    assert max(sizes) < 10_000_000
