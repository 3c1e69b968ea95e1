"""Randomised checks against brute-force Python versions."""

import datetime as dt
import random

from basketry.functions.fiscal import fiscal_fields, python_fiscal_year_start
from basketry.operators.households import connected_components


def brute_fiscal(day: dt.date):
    fy = day.year + 1 if day >= python_fiscal_year_start(day.year + 1) else day.year
    n = (day - python_fiscal_year_start(fy)).days
    week = f"{n // 7 + 1:02d}"
    return (f"{fy}{week}", fy, week, min(4, n // 91 + 1), f"{fy}P{min(13, n // 28 + 1):02d}")


def test_fiscal_fields_match_brute_force(spark):
    rng = random.Random(17)
    days = sorted({dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(0, 365 * 25)) for _ in range(3000)})
    df = spark.createDataFrame([(d,) for d in days], "CALENDAR_DT date")
    f = fiscal_fields("CALENDAR_DT")
    rows = df.select("CALENDAR_DT", *[f[c].alias(c) for c in ("YEAR_WK", "year", "week", "QUARTER", "PERIOD")]).collect()
    for r in rows:
        assert (r.YEAR_WK, r.year, r.week, r.QUARTER, r.PERIOD) == brute_fiscal(r.CALENDAR_DT)
    # Every fiscal year has 52 or 53 whole weeks.
    for fy in range(2016, 2040):
        length = (python_fiscal_year_start(fy + 1) - python_fiscal_year_start(fy)).days
        assert length in (364, 371)


def test_components_of_a_random_graph(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)}
    # A long chain, the slowest case for label propagation.
    edges |= {(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)}
    edges = sorted(e for e in edges if e[0] != e[1])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    members = {}
    for node in {n for e in edges for n in e}:
        members.setdefault(find(node), []).append(node)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == expected
