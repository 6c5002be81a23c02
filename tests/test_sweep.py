"""Running totals of day deltas against a brute-force count over made-up spans."""

from __future__ import annotations

import random

from docketlink.operators.sweep import (
    FIRST_DAY,
    constant_delta,
    day_span_deltas,
    explode_deltas,
    running_totals_at,
)


def _events(rng: random.Random) -> list[tuple[str, int, int, int]]:
    """Made-up spans: a hot key with most rows, reversed and one-day spans included."""
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["k1", "k2", "k3"])
        s = rng.randint(0, 60)
        e = s + rng.randint(-5, 20)  # some end before they start
        rows.append((key, s, e, rng.randint(1, 9)))
    rows += [("k1", 10, 10, 4), ("k1", 10, 10, 4), ("k2", 30, 29, 7)]
    return rows


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    events = _events(rng)
    probes = [(k, d) for k in ("hot", "k1", "k2", "k3", "none") for d in range(-3, 90, 4)]
    probes += [("k1", 10), ("k2", 29), ("k2", 30), ("hot", FIRST_DAY)]
    ev = spark.createDataFrame(events, "k string, s int, e int, w int")
    deltas = explode_deltas(ev, ["k"], [
        constant_delta({"n": "0", "w": "0", "all_n": "1"}),
        *day_span_deltas("s", "e", {"n": "1", "w": "w", "all_n": "0"}),
    ])
    pr = spark.createDataFrame(probes, "k string, day int")
    got = {(r.k, r.day): (r.n, r.w, r.all_n)
           for r in running_totals_at(deltas, pr, ["k"], "day").collect()}

    for k, d in set(probes):
        mine = [x for x in events if x[0] == k]
        active = [x for x in mine if x[1] <= d <= x[2]]
        expect = (len(active), sum(x[3] for x in active), len(mine))
        assert got[(k, d)] == expect, (k, d)
    assert len(got) == len(set(probes))


def test_span_condition_drops_rows(spark):
    ev = spark.createDataFrame([("a", 1, 5, "B"), ("a", 2, 6, "A")], "k string, s int, e int, c string")
    deltas = explode_deltas(ev, ["k"], day_span_deltas("s", "e", {"n": "1"}, when="c = 'B'"))
    pr = spark.createDataFrame([("a", 3)], "k string, day int")
    assert running_totals_at(deltas, pr, ["k"], "day").collect()[0].n == 1
