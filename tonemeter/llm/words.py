"""Hash every word of many texts at once, for operators that compare texts by their words.

A word is a run of characters other than space and the control characters tab to carriage return.
All functions work on flat arrays: the words of all texts one after another, with ``bounds[i]`` to
``bounds[i + 1]`` the words of text ``i``. Texts are handled in blocks of about a megabyte, so memory
does not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    steps = np.full(max(count, 1), _STEP)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, UTF-8 bytes, and byte bounds of the rows. Null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the word bounds of the rows."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = rows[(rows > 0) & (rows < len(data))]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, rows: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a block, and the word bounds of its rows. ``fold_case`` lowers A-Z."""
    starts, ends, bounds = word_spans(data, rows)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    letters = data[~_SPACE[data]]
    if fold_case:
        letters = _LOWER[letters]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    values = _BYTE_VALUES[letters]
    values *= _powers(int(lengths.max()))[places]
    return mix(np.add.reduceat(values, firsts)), bounds


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; windows that cross two texts are for the caller to leave out."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for place, power in enumerate(_powers(width)):
        total += words[place : place + len(total)] * power
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    windows = window_hashes(words, width)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= width:
            yield np.unique(windows[first : last - width + 1])
        elif last > first:
            whole = np.add.reduce(words[first:last] * _powers(last - first))
            yield mix(np.array([whole + np.uint64(last - first)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
