"""Conversation repair against a search over all edit scripts and plain counting.

The chat turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from fleetlens.llm import turn_repair
from fleetlens.llm.turn_repair import joined_scripts, repair_report, stretch_scripts


def cheapest(codes: str) -> tuple[int, str]:
    """Dijkstra over (turn, state) ordered by cost, then by the edits so far."""
    after = {("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    todo: list[tuple[int, str, int, str]] = [(0, "", 0, "")]
    done = set()
    while True:
        cost, edits, i, state = heappop(todo)
        if i == len(codes) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in "ua":
            if (state, role) in after:
                heappush(todo, (cost + 3, edits + "I", i, role))
                if i < len(codes) and codes[i] != "x":
                    same = codes[i].lower() == role
                    heappush(todo, (cost + 3 * (not same) + 3 * codes[i].isupper(), edits + ("K" if same else "R"), i + 1, role))
        if i < len(codes):
            heappush(todo, (cost + 4, edits + "D", i + 1, state))
            if codes[i] in "sS" and state == "":
                heappush(todo, (cost + 3 * codes[i].isupper(), edits + "K", i + 1, "s"))


def test_scripts_are_cheapest_also_in_stretches():
    pick = random.Random(7)
    for _ in range(3000):
        codes = "".join(pick.choice("suuaaaSUAxo") for _ in range(pick.randrange(9)))
        want = cheapest(codes)
        whole = stretch_scripts(codes)
        assert min(whole[0, k] for k in (0, 3) if (0, k) in whole) == want, codes
        at = pick.randrange(len(codes) + 1)
        parts = joined_scripts(stretch_scripts(codes[:at]), stretch_scripts(codes[at:]))
        assert min(parts[0, k] for k in (0, 3) if (0, k) in parts) == want, (codes, at)


def plain(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [r[0] for r in rows if r[0] is not None]
    seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or " ", " " if text is None else text
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        code = role[0] if role[0] in "sua" else "o"
        codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
    initials = [(r[1] or " ")[0] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest(codes)
    out, state, left = [], "", iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            state = "s" if edit == "K" and row[1] == "system" else "a" if state == "u" else "u"
            role = row[1] if edit == "K" else "user" if state == "u" else "assistant"
            out.append(f"{role}:{row[2] if row else ''}")
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [32, 3])
def test_report_matches_plain_repair(table, monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    monkeypatch.setattr(turn_repair, "JOINED_AT_ONCE", 2)
    pick = random.Random(stretch)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?  \t", "é.", "Long. " * 3000]
    convs: dict = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")], 900: [(None, "user", "a."), (None, "user", "a.")]}
    for k in range(60):
        convs[k] = [(pick.choice([t, t, t + 1, t + 3, None]), pick.choice(["system", "user", "assistant", "assistant", "tool", None]), pick.choice(texts) if pick.random() < 0.3 else f"Turn {t}.")
                    for t in range(pick.choice([1, 2, 5, 14]))]
    rows = table([(c, *r, "x") for c, rs in convs.items() for r in rs], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows).collect()}
    assert got == {c: plain(rs) for c, rs in convs.items()}


def test_no_conversations(table):
    assert repair_report(table([], "conv_id long, turn long, role string, text string")).collect() == []
