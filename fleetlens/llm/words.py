"""Splitting UTF-8 text into words inside a task."""

from __future__ import annotations

import string

# Lower-cases A-Z and turns every byte that is not a digit, a letter or part of
# a non-ASCII character into a space.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WHITE = string.whitespace.encode()


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs between ASCII white space, with A-Z lower-cased."""
    return text.lower().split() if text else []


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends and with A-Z lower-cased."""
    return line.strip(_WHITE).lower()
