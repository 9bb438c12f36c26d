"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from fleetlens.llm import shingle_join
from fleetlens.llm.shingle_join import join_sets, near_duplicates


def groups(sets: dict[int, set]) -> dict[int, int]:
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a], changed = label[b], True
    return label


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_tree_join_finds_every_group():
    for seed in range(30):
        pick = random.Random(seed)
        sets = []
        for _ in range(8):
            base = pick.sample(range(400), pick.randint(1, 40))
            for _ in range(pick.randint(1, 6)):
                sets.append({x for x in base if pick.random() > 0.08} | {pick.randrange(400) for _ in range(pick.randint(0, 4))})
        sets = [s for s in sets if s]
        got = join_sets([np.array(sorted(s), np.uint64) for s in sets])
        want = groups(dict(enumerate(sets)))
        assert {frozenset(k for k, g in enumerate(got) if g == x) for x in got} == {
            frozenset(k for k, g in want.items() if g == x) for x in want.values()}


def made_up_documents() -> dict[int, str | None]:
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    docs: dict[int, str | None] = {}
    for _ in range(25):
        base = [word() for _ in range(pick.choice([1, 3, 5, 12, 60, 300]))]
        for _ in range(pick.randint(1, 6)):
            copy = [w if pick.random() > 0.012 else word() for w in base]
            docs[pick.randrange(10**6)] = pick.choice(["  ", "\n", " "]).join(copy)
    return docs | {-5: None, -4: "", -3: " \t\n", -2: "Same Words", -1: "same  words\n"}


def test_groups_match_all_pairs(table):
    docs = made_up_documents()
    want = groups({k: shingles(v) for k, v in docs.items()})
    rows = table([(k, v, 1) for k, v in docs.items()], "doc_id long, text string, component_id int")
    for block in (2_000_000, 500):  # in one block, and cut into many
        got = near_duplicates(rows, block_shingles=block).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert all(r.n_shingles == len(shingles(docs[r.doc_id])) for r in got)


def test_blocks_of_a_large_gathering(table):
    """Near copies and half-copies in one gathering, dealt to many blocks: groups are the same as for all pairs."""
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(80)]
    half = base[:45] + [word() for _ in range(35)]
    docs = {}
    for k in range(160):
        text = list(half if k % 4 == 0 else base)
        for _ in range(pick.choice([0, 1, 2, 4])):
            text[pick.randrange(80)] = word()
        docs[k] = " ".join(text)
    want = groups({k: shingles(v) for k, v in docs.items()})
    rows = table(list(docs.items()), "doc_id long, text string")
    got = near_duplicates(rows, block_shingles=1000).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) > 2


def test_blocks_meet_again_without_the_texts(spark, table, scratch, monkeypatch):
    """The second joins of a large gathering read the shingles of the first ones, not all texts."""
    texts = [" ".join(f"w{j}" if j != k else "x" for j in range(80)) for k in range(60)] + [" ".join(f"w{j}" for j in range(k, k + 60)) for k in range(20)]
    table(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/texts")
    read = []
    linked = shingle_join._linked_sets
    monkeypatch.setattr(shingle_join, "_linked_sets", lambda *a: [links := linked(*a), read.extend(links.inputFiles())][0])
    got = near_duplicates(spark.read.parquet(f"{scratch}/texts"), block_shingles=500)
    assert got.count() == len(texts)
    assert any("block-parts" in f for f in read) and not any(f"{scratch}/texts" in f for f in read)


def test_repeated_and_missing_ids(table):
    one, near, other = "a b c d e f g h i j k l m n o p q r s t", "a b c d e f g h i j k l m n o p q r s u", "one two three four five six"
    rows = table([(5, one), (5, one), (5, other), (3, near), (None, one), (None, "no other text is like this"), (None, None)], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()]
    assert Counter(got) == Counter([(5, 3), (5, 3), (5, 5), (3, 3), (None, 3), (None, None), (None, None)])


def test_empty_table(table):
    assert near_duplicates(table([], "doc_id long, text string")).count() == 0
