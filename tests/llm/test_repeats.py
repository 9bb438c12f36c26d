"""Removal of repeated strings against a plain search for every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlens.llm import repeats
from fleetlens.llm.repeats import RunIndex, without_repeats


def plain(docs: dict[int, bytes], length: int) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - length + 1):
            part = text[start : start + length]
            if part in seen:
                gone[start : start + length] = True
            seen.add(part)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc_id] = (int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g))
    return out


def made_up_texts(seed: int) -> dict[int, str]:
    """Random words with shared passages, copies, and runs of one letter."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7)))
    passages = [" ".join(word() for _ in range(pick.randint(3, 40))) for _ in range(6)]
    docs = {}
    for k in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.4 else " ".join(word() for _ in range(pick.randint(0, 30))) for _ in range(pick.randint(0, 5))]
        docs[k * 3] = "|".join(parts)
    docs[1], docs[2], docs[4], docs[5] = "z" * 300, "z" * 120 + "y", "", docs[9]
    return docs


@pytest.mark.parametrize("length", [8, 30, 100])
def test_same_as_plain_search(table, length):
    docs = made_up_texts(length)
    want = plain({k: v.encode() for k, v in docs.items()}, length)
    got = without_repeats(table([*docs.items()], "doc_id long, text string"), length=length).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert all(r.n_bytes == len(docs[r.doc_id].encode()) for r in got)


def test_passage_between_many_neighbours(table, monkeypatch):
    """A passage with other words around it in every text doesn't bring all of them into one index."""
    pick = random.Random(5)
    words = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    passage = words(90)
    docs = {k: words(70) + passage + words(70) for k in range(4000)}
    docs |= {k: docs[k - 4000][:150] + words(50) for k in range(4000, 4500)}
    indexed = repeats._earlier

    def bounded(length, batches):
        def checked():
            sizes = {}
            for batch in batches:
                for row in batch.to_pylist():
                    sizes[row["anchor"]] = sizes.get(row["anchor"], 0) + len(row["data"])
                assert max(sizes.values(), default=0) <= 1 << 18
                yield batch

        return indexed(length, checked())

    monkeypatch.setattr(repeats, "_earlier", bounded)
    got = without_repeats(table([*docs.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain({k: v.encode() for k, v in docs.items()}, 100)


@pytest.mark.parametrize("length", [8, 30, 100])
def test_same_as_plain_search_without_indexes(table, monkeypatch, length):
    monkeypatch.setattr(repeats, "_LARGEST", 0)
    docs = made_up_texts(length)
    got = without_repeats(table([*docs.items()], "doc_id long, text string"), length=length).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain({k: v.encode() for k, v in docs.items()}, length)


def test_null_text_and_empty_table(table):
    rows = without_repeats(table([(1, None), (2, "short")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == [(1, 0, 0, 0, b""), (2, 5, 0, 0, b"short")]
    assert without_repeats(table([], "doc_id long, text string")).count() == 0


def test_index_matches_direct_comparison():
    texts = [b"abracadabra", b"cadabra abra", b"", b"aaaa", b"abracadabra\x00x"]
    index = RunIndex(texts)
    whole = b"\0".join(texts) + b"\0"
    ends = np.flatnonzero(index.symbols == 0)
    suffix = lambda p: whole[p : ends[np.searchsorted(ends, p)]]
    lengths = index.match_lengths()
    for above, place in zip(index.order, index.order[1:], strict=False):
        a, b = suffix(above), suffix(place)
        shared = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert lengths[place] == shared
    assert index.run_length.sum() == len(whole)
    assert len(index.run_length) < len(whole)


def test_repeated_and_missing_ids(table):
    """Of equal rows the first keeps its text; a row without an id comes after all others."""
    text, other = "".join(random.Random(1).choices("abcdef ", k=400)), "".join(random.Random(2).choices("abcdef ", k=300))
    rows = [(7, text), (7, text), (9, other), (None, other), (None, None), (3, "short"), (3, "short")]
    got = without_repeats(table(rows, "doc_id long, text string")).collect()
    want = [(7, 0, text), (7, 400, ""), (9, 0, other), (None, 300, ""), (None, 0, ""), (3, 0, "short"), (3, 0, "short")]
    assert sorted(((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got), key=str) == sorted(want, key=str)
