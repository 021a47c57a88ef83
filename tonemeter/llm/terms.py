"""Find terms in many texts at once: runs of letters, or of letters and digits, with A-Z lowered.

Every character outside ASCII counts as a letter. The functions work on blocks of UTF-8 bytes as
``words.blocks`` cuts them; ``bounds[i]`` to ``bounds[i + 1]`` are the terms of text ``i``.
"""

from __future__ import annotations

import numpy as np

from tonemeter.llm.words import mix

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[ord("0") : ord("9") + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0x100000001B3)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lowered."""
    return _LOWER[data]


def term_spans(data: np.ndarray, rows: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and lengths of all terms, and the term bounds of the rows."""
    inside = letters[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]
    before[cuts] = after[cuts - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends - starts, np.searchsorted(starts, rows)


def term_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every term of a block of lowered bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    letters = mix(np.arange(1, 257, dtype=np.uint64))[data[np.repeat(starts, lengths) + places]]
    return mix(np.add.reduceat(letters * powers[places], firsts) + lengths.astype(np.uint64))
