"""Spelling variants against a plain edit-distance comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetlens.llm.spelling import near_words, spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(texts: list[str | None], times: int = 10) -> dict[str, tuple]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts))
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 7 and k > 1}
    near = {w: sorted((v for v in n if differ_by_one(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= times * n[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def prose(seed: int, size: int) -> list[str | None]:
    """Made-up words over few letters, so that many are near, some of them far more frequent."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abÀé") for _ in range(pick.choice([6, 7, 7, 8, 9]))) for _ in range(size)]
    words += [w + "X" for w in words[:5]] + [w[1:] for w in words[:20]]
    texts: list[str | None] = [" ".join(pick.choice(words) for _ in range(40)) + "." for _ in range(60)]
    return texts + [" ".join([words[0]] * 500), " ".join([words[0] + "b"] * 40), " ".join([words[0] + "bb"] * 3), None, "", "short x", "-" * 9]


def test_variants_match_plain_comparison(table):
    texts = prose(3, 150)
    docs = table([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n string")
    want = plain(texts)
    assert any(form and root != form for form, root, *_ in want.values())
    for group_words in (16_384, 4):
        got = {r.word: tuple(r)[1:] for r in spelling_variants(docs, group_words=group_words).collect()}
        assert got == want


def test_no_words(table):
    assert spelling_variants(table([], "doc_id long, text string")).collect() == []
    assert spelling_variants(table([(1, None), (2, "only once")], "doc_id long, text string")).collect() == []


def test_each_pair_counts_once(table):
    """Doubled letters fit more than one edit, and groups must not report such pairs twice."""
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaabaaa", "aaabaaaa", "baaaaaa"]
    rows = table([(w, 2 + k) for k, w in enumerate(words)], "word string, n long")
    want = {w: sum(differ_by_one(w, v) for v in words) for w in words}
    for group_words in (100, 1):
        assert {r.word: r.n_near for r in near_words(rows, group_words).collect()} == {w: k for w, k in want.items() if k}
