"""Token ids of text with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# White space in one piece for which the pattern matcher would run out of stack.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary: the argument, or what TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def text_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function from text to its ids (unsigned 32-bit).

    The text ``<|endoftext|>`` counts as the special token of that name.
    """
    import tiktoken

    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # the pattern leaves the last white space to the text that follows
            end = space.end() - (space.end() < len(text))
            parts.append(bpe.encode_to_numpy(text[at : space.start()], allowed_special="all"))
            parts.append(np.array(bpe._encode_single_piece(text[space.start() : end]), np.uint32))
            at = end
        return np.concatenate([*parts, bpe.encode_to_numpy(text[at:], allowed_special="all")])

    return encode
