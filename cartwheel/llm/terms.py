"""The terms of whole texts: runs of chosen ASCII characters and of any characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters, digits

#: Bytes of a long text that are split at once, so that the words' objects stay small beside the text.
PART_BYTES = 1_000_000


def term_table(kept: str) -> bytes:
    """A translation table for UTF-8 bytes: A-Z in lower case, and a blank for ASCII characters not ``kept``."""
    return bytes(ord(chr(i).lower()) if i < 128 and chr(i) in kept else i if i > 127 else 32 for i in range(256))


LETTERS = term_table(ascii_letters)
LETTERS_AND_DIGITS = term_table(ascii_letters + digits)


def term_lists(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists of bounded length; null text has none."""
    text = (text or b"").translate(table)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end
