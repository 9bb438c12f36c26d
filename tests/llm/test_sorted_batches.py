"""Steps that read sorted rows batch by batch give the same for every cut into batches."""

from __future__ import annotations

import random

import pyarrow as pa

from fleetlens.llm.repeats import _repeated
from fleetlens.llm.shingle_join import _meetings


def sorted_rows(seed: int) -> tuple[list[tuple[int, int, int]], int]:
    pick = random.Random(seed)
    keys = pick.choice([2, 30])
    return sorted((pick.randint(0, keys), pick.randint(0, 2), k) for k in range(pick.randint(0, 20))), pick.randint(1, 6)


def run(step, rows: list[tuple], names: list[str], size: int) -> list[dict]:
    table = pa.table({c: pa.array([r[k] for r in rows], pa.int64()) for k, c in enumerate(names)})
    return [row for batch in step(iter(table.to_batches(max_chunksize=size))) for row in batch.to_pylist()]


def test_repeated_anchors_and_first_stretches():
    for seed in range(200):
        rows, size = sorted_rows(seed)
        anchors = [a for a, _, _ in rows]
        want = [{"anchor": a, "whole": w, "place": k, "first": (a, w) not in [r[:2] for r in rows[:i]]}
                for i, (a, w, k) in enumerate(rows) if anchors.count(a) > 1 or a in (anchors[0], anchors[-1])]
        assert run(_repeated, rows, ["anchor", "whole", "place"], size) == want


def test_sets_link_to_the_first_with_their_key():
    for seed in range(200):
        rows, size = sorted_rows(seed)
        pairs = sorted((a, k) for a, _, k in rows)
        first: dict[int, int] = {}
        for band, k in pairs:
            first.setdefault(band, k)
        want = {(k, first[band], None) for band, k in pairs if k != first[band]}
        want |= {(first[band], first[band], band) for band, _ in pairs[:1] + pairs[-1:]}
        assert {(r["a"], r["b"], r["band"]) for r in run(_meetings, pairs, ["band", "set_id"], size)} == want
