"""Source mixes against plain arithmetic and against every possible small flow."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from fleetlens.llm.mixing import STEPS, capped_targets, mixed, n_words, routed, routes


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    capped: dict = {}
    while True:
        free = {s for s in sizes if s not in capped}
        rest = sum(sizes.values()) - sum(capped.values())
        total = sum(weights[s] for s in free)
        shares = {s: rest * weights[s] / total for s in free}
        over = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


def test_targets_match_repeated_sharing(table):
    sizes = {"a": 100, "b": 5, "c": 7000, "d": 0, None: 40, "é": 900}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2, 1)))
    rows = table([(s, n, float(weights[s])) for s, n in sizes.items()], "source string, size long, weight double")
    got = {r.source: r.target for r in capped_targets(rows).collect()}
    want = plain_targets(sizes, weights, 3)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)
    assert [r.target for r in capped_targets(rows.where("size = 0")).collect()] == [0]
    assert capped_targets(rows.where("false")).collect() == []


def test_small_flows_are_full_and_cheapest():
    """Against all ways to take 0 to 2 passes of each combination in steps."""
    pick = random.Random(5)
    for _ in range(60):
        members = [sorted(pick.sample(range(3), pick.choice([1, 2, 3]))) for _ in range(3)]
        sizes, quotas = [STEPS * pick.choice([0, 1, 2]) for _ in members], [pick.choice([0, 2, 5, 9, 30]) for _ in range(3)]

        def fits(taken) -> bool:
            """Every set of combinations must find room in the quotas of its sources."""
            sets = product([False, True], repeat=len(members))
            return all(sum(t for t, on in zip(taken, x) if on) <= sum(quotas[s] for s in {s for m, on in zip(members, x) if on for s in m}) for x in sets)

        def cost(taken) -> int:
            return sum(sum(k * STEPS // size for k in range(t)) for t, size in zip(taken, sizes) if size)

        ways = [t for t in product(*(range(2 * n + 1) for n in sizes)) if fits(t)]
        best = min((-sum(t), cost(t)) for t in ways)
        found = routes(sizes, members, quotas, most=2)
        taken = [sum(f.values()) for f in found]
        assert (-sum(taken), cost(taken)) == best
        assert all(set(f) <= set(m) for f, m in zip(found, members))
        assert all(sum(f.get(s, 0) for f in found) <= q for s, q in enumerate(quotas))


def test_overlapping_sources_reach_their_targets(table):
    pick = random.Random(2)
    kinds = [["web"], ["news", "web"], ["news"], ["books"], [None], [], None]
    docs = [(k, pick.choice(kinds), pick.choice([0, 1, 3, 20, 90, 400]), "x") for k in range(900)]
    docs += [docs[0]] * 5
    rows = table(docs, "doc_id long, sources array<string>, size long, repeats string")
    targets = table([("web", 9000.0), ("news", 9000.0), ("books", 25000.0), (None, 100.0), ("gone", 50.0)], "source string, target double")
    out = mixed(rows, targets, seed=4).collect()
    assert sorted((r.doc_id, r.size) for r in out) == sorted((d[0], d[2]) for d in docs)
    assert all(0 <= r.repeats <= 3 for r in out)
    assert not any(r.repeats for r in out if not r.sources or not r.size)
    taken: dict = defaultdict(int)
    for r in out:
        taken[tuple(sorted(r.sources or [], key=str))] += r.repeats * r.size
    size = F.sum("size").alias("size")
    combos = rows.where("size > 0 and size(sources) > 0").groupBy("sources").agg(size)
    flow: dict = defaultdict(int)
    per_source: dict = defaultdict(int)
    for r in routed(combos, targets).collect():
        flow[tuple(sorted(r.sources, key=str))] += r.words
        per_source[r.source] += r.words
    assert per_source == {"web": 9000, "news": 9000, "books": 25000, None: 100}
    assert all(abs(taken[c] - n) <= 3 for c, n in flow.items())
    again = mixed(rows.repartition(7), targets, seed=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))
    other = mixed(rows, targets, seed=5).collect()
    assert sorted(map(str, other)) != sorted(map(str, out))
    assert mixed(rows.where("false"), targets).collect() == []


def test_word_counts(table):
    texts = {1: None, 2: "", 3: " \t\n", 4: "a\x0bb  c d", 5: "x " * 70_000}
    rows = table([*texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.n for r in rows.select("doc_id", n_words(F.col("text")).alias("n")).collect()} == {1: 0, 2: 0, 3: 0, 4: 3, 5: 70_000}
