"""Reinstalled machines, lasting cache changes, restart waves and problem days against plain searches on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations

import numpy as np

from fleetlens.operators.cache_changes import cache_behaviour_changes, segment_starts
from fleetlens.operators.machines import reinstalled_computers
from fleetlens.operators.problem_days import ProblemDays
from fleetlens.operators.restarts import restart_waves

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def cheapest_cuts(values: list[int], penalty: Fraction) -> list[int]:
    n, mean = len(values), Fraction(sum(values), len(values))
    cut = penalty * sum((v - mean) ** 2 for v in values) / n

    def cost(starts: tuple[int, ...]) -> Fraction:
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum(v * v for v in p) - Fraction(sum(p) ** 2, len(p)) for p in parts) + cut * (len(parts) - 1)

    ways = [(0, *rest) for k in range(n) for rest in combinations(range(1, n), k)]
    return list(min(ways, key=lambda w: (cost(w), len(w), w)))


def test_segments_are_cheapest():
    pick = random.Random(1)
    for _ in range(250):
        values = [pick.choice([0, 1, 2, 500, 1000]) for _ in range(pick.randrange(1, 10))]
        for penalty in ("8.5", "1", "0.5"):
            assert segment_starts(np.array(values, float), float(penalty)) == cheapest_cuts(values, Fraction(penalty)), (values, penalty)


def test_cache_changes_by_volume(spark):
    rates = [90.0] * 20 + [40.5] * 20
    rows = [("h", "v", START + timedelta(hours=k), r) for k, r in enumerate(rates)] + [("h", "w", START, None), ("h", "x", START, 7.0)]
    table = spark.createDataFrame(rows, "host string, volume string, observed_at timestamp, read_hit_pct double")
    got = [tuple(r) for r in cache_behaviour_changes(table.withColumn("read_hit_pct", table.read_hit_pct.cast("decimal(4,1)"))).orderBy("volume", "segment").collect()]
    times = [(START + timedelta(hours=k)).replace(tzinfo=None) for k in (0, 19, 20, 39)]
    assert got == [("h", "v", 1, *times[:2], 20, 90.0, None), ("h", "v", 2, *times[2:], 20, 40.5, -49.5), ("h", "x", 1, times[0], times[0], 1, 7.0, None)]


def test_ids_continue_the_machine_last_active(spark):
    pick = random.Random(4)
    periods = {f"c{k:02}": sorted(pick.sample(range(60), 2)) for k in range(40)} | {"one": [5, 5], "two": [5, 5]}
    names = {c: pick.choice(["Alpha", "ALPHA", "alpha ", "beta"]) for c in periods} | {"nameless": None}
    computers = spark.createDataFrame([(c, n) for c, n in names.items() if n] + [("silent", "beta")], "computer_id string, name string")
    states = [(c, START + timedelta(hours=h)) for c, p in periods.items() for h in p] + [("nameless", START)]
    want, machines = {}, defaultdict(list)
    for c, (a, b) in sorted(periods.items(), key=lambda x: (x[1][0], x[0])):
        known = machines[names[c].lower()]
        free = [m for m in known if m[1] < a]
        if free:
            m = min(free, key=lambda m: (-m[1], m[0]))
            m[1], m[2] = b, m[2] + 1
        else:
            m = [c, b, 1]
            known.append(m)
        want[c] = (m[0], m[2])
    rows = reinstalled_computers(computers, spark.createDataFrame(states * 2, "computer_id string, changed_at timestamp")).collect()
    assert {r.computer_id: (r.machine_id, r.place) for r in rows} == want and len(rows) == len(want)


def check_waves(plan: dict[str, int], groups: dict[str, set]) -> None:
    """The laws of a plan: limits hold, and nobody could restart earlier."""
    assert not plan or set(plan.values()) == set(range(1, max(plan.values()) + 1))
    limit = {g: max(len(m) // 10, 1) for g, m in groups.items()}
    used = Counter((g, w) for c, w in plan.items() for g, m in groups.items() if c in m)
    assert all(n <= limit[g] for (g, _), n in used.items())
    for c, wave in plan.items():
        own = [g for g, m in groups.items() if c in m]
        assert all(any(used[g, w] >= limit[g] for g in own) for w in range(1, wave))


def test_restart_waves_keep_their_laws(spark):
    pick = random.Random(8)
    ids = [f"c{k:03}" for k in range(230)]
    groups = {"root": set(ids[:-3]), **{f"g{k}": set(pick.sample(ids[:-3], size)) for k, size in enumerate([3, 9, 25, 60, 120])}}
    waiting = pick.sample(ids, 90) + [ids[-1]]
    computers = spark.createDataFrame([(c, "same") for c in ids], "computer_id string, name string")
    members = spark.createDataFrame([(c, g) for g, m in groups.items() for c in m] + [(ids[0], "gone"), ("stranger", "g0")] * 2, "computer_id string, group_id string")
    known = spark.createDataFrame([(g,) for g in groups], "group_id string")
    rows = restart_waves(computers.where(computers.computer_id.isin(waiting)).withColumnRenamed("name", "computer_name"), computers, members, known).collect()
    plan = {r.computer_id: r.wave for r in rows}
    assert len(rows) == len(plan) == len(set(waiting)) and plan[ids[-1]] == 1
    check_waves(plan, groups)


def test_problem_days_add_late_rows_and_count_each_computer_once(spark, scratch):
    pick = random.Random(3)
    rows = [(f"c{pick.randrange(3000)}", pick.choice([2, 4, 5, 5, 6]), START + timedelta(days=min(pick.randrange(12), 9), hours=3)) for _ in range(9000)]
    first, last = date(2023, 12, 31), date(2024, 1, 11)
    days = ProblemDays(scratch)
    for part in (rows[:6000], rows[6000:], rows[:500]):
        days.add(spark.createDataFrame(part, "computer_id string, state int, changed_at timestamp"))
    got = {(r.from_day, r.to_day): r.computers for r in days.periods(spark, first, last).collect()}
    assert len(got) == 12 * 13 // 2
    off = 0
    for (a, b), n in got.items():
        true = len({c for c, s, t in rows if s in (5, 6) and a <= t.date() <= b})
        off += abs(n - true) > max(0.05 * true, 2)
        assert true or n == 0
    assert off <= 0.05 * len(got)
