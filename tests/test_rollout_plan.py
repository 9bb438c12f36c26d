"""The rollout plan against a plain greedy choice over all open installs of a small made-up fleet."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from fleetlens.operators.rollout_plan import greedy_cover, patch_rollout_plan

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)


def plain_plan(pairs: set, usable: set, links: set, states: dict) -> list[tuple]:
    newer = {u: {b for a, b in links if a == u} for u in {a for a, _ in links}}

    def above(u: str) -> set:
        found, todo = set(), [u]
        while todo:
            for v in newer.get(todo.pop(), ()):
                if v not in found:
                    found.add(v)
                    todo.append(v)
        return found

    closes: dict = {}
    for c, u in pairs:
        for s in {u} | {s for s in above(u) if s in usable and states.get((c, s)) not in (1, 4)}:
            closes.setdefault(s, set()).add((c, u))
    left, steps = set(pairs), []
    while left:
        best = min(closes, key=lambda s: (-len(closes[s] & left), s))
        gone = closes[best] & left
        left -= gone
        steps.append((len(steps) + 1, best, f"title {best}", len(gone), len(left)))
    return steps


def test_plan_matches_plain_greedy_choice(spark):
    pick = random.Random(11)
    names = [f"u{k:02}" for k in range(24)]
    links = {(pick.choice(names), pick.choice(names)) for _ in range(22)} | {("u00", "u01"), ("u01", "u00"), ("u02", "gone"), ("gone", "u03")}
    states = {(f"c{c}", u): pick.choice([0, 1, 2, 2, 3, 4, 5, 6]) for c in range(40) for u in names if pick.random() < 0.7}
    pairs = {p for p, s in states.items() if s in (2, 3, 5, 6)}
    flags = {u: (pick.random() < 0.1, pick.random() < 0.1) for u in names}
    updates = spark.createDataFrame([(u, f"title {u}", *flags[u]) for u in names], "update_id string, title string, is_declined boolean, is_expired boolean")
    history = [(c, u, s, NOW - timedelta(days=1)) for (c, u), s in states.items()] + [(*min(pairs), 4, NOW - timedelta(days=9))]
    changes = spark.createDataFrame(history * 2, "computer_id string, update_id string, state int, changed_at timestamp")
    chains = spark.createDataFrame(sorted(links) * 2, "update_id string, superseding_update_id string")
    open_pairs = spark.createDataFrame(sorted(pairs) * 2, "computer_id string, update_id string")
    got = [tuple(r) for r in patch_rollout_plan(open_pairs, updates, chains, changes).orderBy("step").collect()]
    usable = {u for u in names if not any(flags[u])}
    assert got == plain_plan(pairs, usable, links, states)
    assert patch_rollout_plan(open_pairs.where("false"), updates, chains, changes).collect() == []


def test_ties_take_the_smallest_update():
    assert list(greedy_cover([(["b", "a"], 2), (["b"], 1), (["c"], 3)])) == [("b", 3), ("c", 3)]
    assert list(greedy_cover([(["b", "c"], 4), (["a", "b"], 4), (["a"], 4)])) == [("a", 8), ("b", 4)]
