"""Repeated rows, missing keys and long white space, which must neither lose nor multiply anything.

The messages are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from fleetlens.llm.quotes import threaded
from fleetlens.llm.tokens import text_encoder
from fleetlens.llm.vector_links import linked_vectors


def test_equal_vectors_come_back_once_each(table):
    rows = [(1, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "a", [1.0, 0.1]), (None, "a", [1.0, 0.0]), (3, "b", [1.0, 0.0])]
    got = linked_vectors(table(rows, "vec_id long, label string, embedding array<double>")).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in got) == [("1", 2, "1"), ("1", 2, "1"), ("2", 2, "1"), ("3", 0, "3"), ("None", 0, "None")]


def test_no_message_is_lost(table):
    rows = [(1, 0, "The pump broke."), (1, 1, "Which one?"), (1, 1, "> The pump broke.\nSince when?"), (1, 2, "> Since when?\nNoon."),
            (1, None, "No turn."), (None, 3, "> Quoted.\nNo conversation."), (1, 0, "The pump broke.")]
    got = {r.text: r for r in threaded(table(rows, "conv_id long, turn long, text string")).collect()}
    assert set(got) == {"The pump broke.", "Which one?", "Since when?", "Noon.", "No turn.", "No conversation."}
    assert got["Since when?"].reply_to == 0 and got["Noon."].reply_to == 1
    assert sorted(got[t].position for t in ("The pump broke.", "Which one?", "Since when?", "Noon.")) == [1, 2, 3, 4]
    alone = got["No conversation."]
    assert (alone.reply_to, alone.thread, alone.depth, alone.n_quoted, alone.n_linked, alone.position) == (None, 3, 0, 1, 0, 1)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("space", [" ", "\n", " \n\u3000"])
def test_long_white_space_has_the_usual_ids(space):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    usual, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), text_encoder(folder)
    for text in (f"a b{space * 120_000}word", f"{space * 120_000}", f"x{space * 120_000}{space[0]}1 {space * 101_000}"):
        assert encode(text).tolist() == usual.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 2_000_000 + "b")) == 2_000_001
