"""The other corpus operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import packing
from fleetlens.llm.decontaminate import decontaminated, with_overlap
from fleetlens.llm.line_runs import LineRuns, line_hashes, without_repeated_lines
from fleetlens.llm.quotes import passages_of, threaded
from fleetlens.llm.training_order import permuted, training_shards
from fleetlens.llm.url_templates import TreeSettings, judged_urls
from fleetlens.llm.vector_links import linked_vectors

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- benchmark passages ---

def alnum(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def overlap(text: str | None, items: dict[int, str | None]) -> tuple:
    words, hit, found = alnum(text), set(), set()
    for item_id, item in items.items():
        own = alnum(item)
        for start in range(max(1, len(own) - 12) if own else 0):
            window = own[start : start + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


def test_benchmark_overlap(spark, table):
    pick = random.Random(1)
    prose = lambda n: " ".join(pick.choice(["ab", "Cd", "ef", "é1", "x-y", "_"]) for _ in range(n))
    items = {k: prose(pick.choice([14, 20, 40])) for k in range(12)} | {50: None, 51: "?!", 52: "Only here, twice", 53: "only here twice"}
    docs: dict[int, str | None] = {k: prose(pick.choice([0, 5, 60])) + " " + (pick.choice([*items.values()]) or "") + "." + prose(30) for k in range(60)}
    docs |= {100: None, 101: "", 102: "only HERE twice " + "word " * 57, 103: "only HERE twice " + "word " * 58}
    rows = table([(k, v, "x") for k, v in docs.items()], "doc_id long, text string, n_hit string")
    bench = table([*items.items()], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in with_overlap(rows, bench).collect()}
    want = {k: overlap(v, items) for k, v in docs.items()}
    assert got == want
    assert want[102][4] and not want[103][4]
    kept = decontaminated(rows, bench)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in want.items() if not v[4]}
    none = with_overlap(rows, bench.where("false")).agg(F.sum("n_hit"), F.sum("n_words")).first()
    assert tuple(none) == (0, sum(v[0] for v in want.values()))


def test_benchmark_in_blocks_finds_the_same(table):
    from fleetlens.llm.decontaminate import benchmark_matches

    bench = table([(k, f"item {k} has these words") for k in range(9)], "item_id long, text string")
    docs = table([(1, "so item 3 has these words and item 4 has these words"), (2, "item 3 has")], "doc_id long, text string")
    one, many = ({r.doc_id: r._bench_found for r in benchmark_matches(docs, bench, block_words=n).collect()} for n in (10**6, 20))
    assert one == many
    assert one[1].items == [3, 4] and one[1].spans == [1, 6, 7, 12] and one[1].longest == 5


def test_longest_match_and_items_without_an_id(table):
    words = [f"w{k}" for k in range(40)]
    shared = " ".join([*words[:14], "other", "words"])
    bench = table([(1, " ".join(words[:20])), (2, shared), (None, " ".join(words[20:40])), (3, "w3 w4")], "item_id long, text string")
    docs = table([(1, " ".join(["x", *words[:20], "y"])), (2, " ".join(words[20:40])), (3, " ".join(words[:13]))], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.longest_match) for r in with_overlap(docs, bench).collect()}
    assert got == {1: (20, 3, 20), 2: (20, 0, 20), 3: (13, 3, 13)}


def test_many_blocks_are_written_in_between(table):
    from fleetlens.llm.decontaminate import BLOCKS_AT_ONCE, benchmark_matches

    bench = table([(k, f"item {k} has these words") for k in range(30)], "item_id long, text string")
    docs = table([(k, f"so item {k} has these words") for k in range(40)], "doc_id long, text string")
    found = benchmark_matches(docs, bench, block_words=int(750 / 2 / (BLOCKS_AT_ONCE + 1)), keep_text=False)
    assert found.columns == ["doc_id", "_bench_found"]
    assert {r.doc_id: r._bench_found["items"] for r in found.collect()} == {k: [k] if k < 30 else [] for k in range(40)}


# --- repeated lines ---

def lines_kept(docs: dict[int, str | None]) -> dict[int, tuple]:
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders: dict[str, set] = {}
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines(table):
    pick = random.Random(2)
    pool = [("É" if k % 3 else "Line ") + "word " * pick.randint(1, 6) + str(k) for k in range(40)] + ["", " ", "é" * 19, "é" * 20]
    vary = lambda x: pick.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and pick.random() < 0.3 else x) + pick.choice(["", "\r", " \v"])
    docs: dict[int, str | None] = {k: "\n".join(vary(pick.choice(pool)) for _ in range(pick.randint(0, 9))) for k in range(80)}
    docs |= {200: None, 201: "", 202: "\n\n"}
    rows = table([(k, v, 7) for k, v in docs.items()], "doc_id long, text string, n_lines int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in without_repeated_lines(rows).collect()}
    assert got == lines_kept(docs)
    assert without_repeated_lines(rows.where("false")).count() == 0


def test_runs_are_merged_by_level_and_know_old_lines(spark, table):
    runs = LineRuns(spark)
    for k in range(9):
        batch = line_hashes(table([(k, f"a line that every batch holds\nthe line of batch number {k}")], "doc_id long, text string"))
        assert runs.new_lines(batch).count() == (2 if k == 0 else 1)
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted((r.n_docs, r.last_doc) for r in runs.lines().collect()) == [*((1, k) for k in range(9)), (9, 8)]


def test_counts_of_known_lines_join_those_of_new_ones(spark, table):
    pick = random.Random(3)
    docs = {k: "\n".join(f"a line with the number {pick.randint(0, 30)}" for _ in range(4)) for k in range(60)}
    runs = LineRuns(spark)
    for k in range(6):
        runs.add(line_hashes(table([(i, t) for i, t in docs.items() if i % 6 == k], "doc_id long, text string")))
    holders: dict[str, set[int]] = {}
    for i, text in docs.items():
        for line in text.split("\n"):
            holders.setdefault(line, set()).add(i)
    assert sorted((r.n_docs, r.last_doc) for r in runs.lines().collect()) == sorted((len(x), max(x)) for x in holders.values())


def test_repeated_lines_beside_columns_of_any_name(table):
    rows = table([(k, "the very same line in all documents", "x", "y") for k in range(3)], "doc_id long, text string, _drop string, _doc string")
    kept = without_repeated_lines(rows)
    assert kept.columns == [*rows.columns, "n_lines", "n_dropped"]
    assert {(r.doc_id, r.n_dropped, r._drop, r._doc) for r in kept.collect()} == {(0, 1, "x", "y"), (1, 1, "x", "y"), (2, 0, "x", "y")}


# --- vectors ---

def test_linked_vectors(table):
    random_ = np.random.default_rng(4)
    rows = []
    for k in range(400):
        base = random_.normal(size=8)
        for _ in range(int(random_.choice([1, 1, 2, 9]))):
            near = base + random_.normal(size=8) * random_.choice([0.0, 0.1, 0.3]) * np.linalg.norm(base) / 3
            rows.append((len(rows) * 2, [float(x) for x in near * random_.choice([1, 2.5])], int(k % 3)))
    rows += [(5001, None, 1), (5003, [0.0] * 8, 1), (5005, [None] * 8, 1), (5007, [float("nan")] * 8, 1), (5009, rows[0][1], None), (5011, rows[0][1][:7], 0),
             (5013, [float("inf")] + [1.0] * 7, 1), (5015, [], 2)]
    tight = random_.normal(size=8)
    rows += [(6001 + 2 * k, [float(x) for x in tight + random_.normal(size=8) * 0.01], 2) for k in range(200)]
    good = [(i, np.array(v, float), part) for i, v, part in rows if v and len(v) == 8 and part is not None and None not in v]
    good = [(i, v / np.linalg.norm(v), part) for i, v, part in good if np.isfinite(v).all() and v.any()]
    label, links = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    units, ids, parts = np.array([v for _, v, _ in good]), np.array([i for i, *_ in good]), np.array([p for *_, p in good])
    near = (units @ units.T >= 0.93) & (parts[:, None] == parts)
    links |= dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist(), strict=True))
    low = ids.copy()
    while (new := np.where(near, low, 10**9).min(axis=1)).tolist() != low.tolist():
        low = new
    label |= dict(zip(ids.tolist(), low.tolist(), strict=True))
    for block in (4000, 100):
        got = linked_vectors(table(rows, "vec_id long, embedding array<double>, label int"), block_rows=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], label[i], label[i] == i) for i, *_ in rows}


# --- token sequences ---

def test_permutation_is_complete_and_keyed():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(size), size, "k").tolist()) == list(range(size))
    assert permuted(np.arange(1000), 1000, "a").tolist() != permuted(np.arange(1000), 1000, "b").tolist()


@needs_tokenizer
def test_shards_hold_every_token_in_order(table):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(6)
    docs = {k: " ".join(pick.choice(["token", "don't", "é", "\n\n", "  ", "<|endoftext|>", "42"]) for _ in range(pick.choice([0, 3, 200]))) for k in range(90)}
    shards = training_shards(table([*docs.items()], "doc_id long, text string"), tokens=64, stride=10)
    rows = sorted(shards.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(r.shard == r.slot // 10 and r.shard_row == r.slot % 10 and len(r.ids) == 128 for r in rows)
    got = [i for r in rows for i in np.frombuffer(r.ids, "<u2")[: r.n_tokens].tolist()]
    want = [i for text in docs.values() for i in [*exact.encode(text, add_special_tokens=False).ids, 2]]
    assert sorted(got) == sorted(want)
    assert {d for r in rows for d in r.doc_ids} == set(docs)


@needs_tokenizer
def test_packing_places_every_piece_once(table):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    docs: dict[int, str | None] = {k: "word and " * pick.choice([0, 10, 100, 511, 512, 900, 1500]) for k in range(200)} | {999: None}
    rows = packing.packed_documents(table([*docs.items()], "doc_id long, text string")).collect()
    ids = {k: [*exact.encode(v or "", add_special_tokens=False).ids, 2] for k, v in docs.items()}
    by_doc: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for k, parts in by_doc.items():
        assert [p for p, *_ in parts] == list(range(len(parts)))
        assert sum(n for *_, n in parts) == len(ids[k]) and all(n == 1024 for *_, n in parts[1:])
    assert by_doc.keys() == docs.keys()
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= 1.05 * sum(filled.values()) / 1024 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_to_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 90, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=6000, weights=(1, 1, 1), rule=rule)
    bins, _ = packing.best_fit(np.minimum(lengths, 77), capacity)
    for k in np.unique(bins):
        own = np.minimum(lengths, 77)[bins == k]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit(np.array([101]), capacity)


# --- conversations (messages made up for the test) ---

def test_quotes_link_replies(table):
    rows = [
        (1, 0, "Which disk is full?\n\nPlease check today."),
        (1, 1, "> Which disk   is FULL?\nThe second one."),
        (1, 2, "> Please check today.\n\nWill do."),
        (1, 3, ">> Which disk is full?\n> The second one.\n\nThanks.\n> words nobody wrote"),
        (1, 4, None),
        (2, 0, "> The second one.\nother conversation"),
        (None, 1, "on its own"),
    ]
    got = {(r.conv_id, r.turn): r for r in threaded(table([(*r, "u") for r in rows], "conv_id long, turn long, text string, depth string")).collect()}
    assert len(got) == 7
    assert got[1, 3].text == "Thanks." and got[1, 4].text == ""
    assert {k: v.reply_to for k, v in got.items()} == {(1, 0): None, (1, 1): 0, (1, 2): 0, (1, 3): 1, (1, 4): 3, (2, 0): None, (None, 1): None}
    assert (got[1, 3].n_quoted, got[1, 3].n_linked) == (3, 2)
    assert sorted(r.position for k, r in got.items() if k[0] == 1) == [1, 2, 3, 4, 5]


def test_quotes_of_single_lines_and_sentences(table):
    rows = [
        (1, 0, "The disk is full. Please check\nit today. Call me.\nRoom 12 is open."),
        (1, 1, "Which one?"),
        (1, 2, "> Please check it today.\nDone."),
        (1, 3, "> room 12 is open.\nThanks."),
        (1, 4, "> Call me.\n> Room 12 is open.\nI will."),
        (1, 5, "> Call him.\nWhom?"),
    ]
    got = {r.turn: (r.reply_to, r.n_linked) for r in threaded(table(rows, "conv_id long, turn long, text string")).collect()}
    assert got == {0: (None, 0), 1: (0, 0), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (4, 0)}


def test_the_longest_and_rarest_piece_decides(table):
    rows = [
        (1, 0, "The pump broke at noon today. Thanks. See you."),
        (1, 1, "Noted.\n\nThanks."),
        (1, 2, "Which one?"),
        (1, 3, "> The pump broke at noon today. Thanks.\nIt runs again."),
        (1, 4, "> Thanks.\n\n> Which one?\nThe old one."),
    ]
    got = {r.turn: r.reply_to for r in threaded(table(rows, "conv_id long, turn long, text string")).collect()}
    assert got == {0: None, 1: 0, 2: 1, 3: 0, 4: 2}


def test_passages_of_a_very_long_message():
    lines = [f"{'> ' * (k // 1000 % 3)}line {k}" for k in range(300_000)]
    found = passages_of("\r\n".join(lines))
    assert len(found) == 300 and [level for level, _ in found[:4]] == [0, 1, 2, 0]
    assert "\n".join(text for _, text in found).split("\n") == [f"line {k}" for k in range(300_000)]
    assert passages_of("a\n \t\nb\n>\n> c\n>> d \n") == [(0, "a"), (0, "b"), (1, "c"), (2, "d")]
    assert passages_of(None) == passages_of("") == []


# --- page addresses ---

def test_urls_by_rule_and_template(table):
    one = {"http://A.com/x": ("a.com", "/x", "com/", "allow"), "https://example.com/en/1?q": ("example.com", "/en/1", "example.com/en/", "block"),
           "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "ftp://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
           "http://net/fr/a#b": ("net", "/fr/a", "net/fr/", "block"), "http://xnet/fr/a": ("xnet", "/fr/a", None, "allow"), "no scheme": ("", "", None, "allow"),
           "http://b.com": ("b.com", "", None, "allow"), "http://b.com?a/b://c": ("b.com", "", None, "allow"), "": ("", "", None, "allow")}
    rows = [(k, url, None, "x") for k, url in enumerate(one)] + [(100, None, 1, "x")]
    rows += [(1000 + k, f"http://shop.org/{'spam' if k % 2 else 'news'}/{k}.html", k % 2 ^ 1, "x") for k in range(400)]
    got = {r.page_id: r for r in judged_urls(table(rows, "page_id long, url string, good int, host string"), settings=TreeSettings(least_pages=10)).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(len(one))] == [*one.values()]
    assert (got[100].host, got[100].path, got[100].verdict) == ("", "", "allow")
    assert {(got[1000 + k].template, got[1000 + k].verdict) for k in range(400)} == {("/spam/*", "block"), ("/news/*", "allow")}
    assert len(got) == len(rows)


def test_one_bad_section_among_many(table):
    rows = [(k, f"http://shop.site/section{k % 60}/{k}", int(k % 60 > 0)) for k in range(3000)]
    got = judged_urls(table(rows, "page_id long, url string, good int")).collect()
    assert {(r.page_id % 60 == 0, r.verdict) for r in got} == {(True, "block"), (False, "allow")}


def test_urls_that_part_deep_in_their_paths(table):
    rows = [(k, f"http://shop.site/a/b/c/d/e/{'spam' if k % 4 == 0 else 'news'}/{k}", int(k % 4 > 0)) for k in range(400)]
    got = judged_urls(table(rows, "page_id long, url string, good int")).collect()
    assert {(r.page_id % 4 == 0, r.verdict) for r in got} == {(True, "block"), (False, "allow")}
    assert len(got) == len(rows)
