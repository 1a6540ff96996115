"""Words of UTF-8 text, found by byte operations alone."""

from __future__ import annotations

from collections.abc import Iterator

#: A to Z become lower case; every other ASCII character that is no letter or digit becomes a blank.
#: Bytes from 128 on belong to characters outside ASCII and stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256))
#: Bytes that are split at a time, so that a very long text never stands in memory as a list of words.
BLOCK = 1 << 20


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in order, a list for about every megabyte."""
    blank = text.translate(WORD_BYTES)
    at = 0
    while at < len(blank):
        end = blank.find(b" ", at + BLOCK)
        end = len(blank) if end < 0 else end
        yield blank[at:end].split()
        at = end
