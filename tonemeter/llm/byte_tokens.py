"""Token ids of many texts, equal to those of a byte-level BPE tokenizer, with each distinct word encoded once.

The tokenizer splits a text at some places whatever else stands around them: before a space next to a visible
character, between a letter and a mark, and after a single line end. So texts can be cut there, equal parts
be encoded once, and the ids be put together again. Strings such as ``<|endoftext|>`` in a text are
ordinary text.

A call of the tokenizer costs more than the few letters of a part. So new parts are handed over many at a time,
as one text with cuts at the same kind of place, and the bytes that each id stands for tell where a part ends.
"""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

#: Distinct parts of which the ids are remembered.
REMEMBERED = 400_000
#: New parts that the tokenizer gets as one text.
TOGETHER = 64

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


def _cuts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each byte, whether the tokenizer splits before it. ``rows`` are the bounds of the texts in ``data``."""
    visible = _VISIBLE[data]
    beside = np.zeros(len(data), bool)
    beside[:-1] = visible[1:]
    beside[rows[(rows > 0) & (rows < len(data))] - 1] = False
    beside[1:] |= visible[:-1]
    cuts = (data == 0x20) & beside
    cuts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cuts[2:] |= visible[:-2] & (data[1:-1] == 0x0A) & visible[2:]
    return cuts


class ByteTokens:
    """An encoder for the contents of a ``tokenizers`` file of the byte-level kind without a prefix space."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(names.values(), default=0) + 1, np.int64)  # one character of a name stands for one byte
        self.sizes[list(names.values())] = [len(name) for name in names]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of each part; its ids lie between two bounds
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: pa.StringArray) -> None:
        """Encode parts that aren't known yet and number them in their order."""
        _, bounds, data = parts.buffers()
        bounds = np.frombuffer(bounds, np.int32)[: len(parts) + 1]
        data = np.frombuffer(data, np.uint8)[: bounds[-1]]
        first = ~_cuts(data, bounds[:0])[bounds[:-1]]
        first[::TOGETHER] = True
        joined = [*bounds[:-1][first].tolist(), len(data)]
        texts = [data[a:b].tobytes().decode() for a, b in zip(joined[:-1], joined[1:], strict=True)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(encoding.ids for encoding in found), np.uint32)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), bounds[1:]) + 1
        self.bounds = np.concatenate([self.bounds, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block as ``words.blocks`` cuts it, and the bounds of the texts in them."""
        cuts = _cuts(data, rows)
        cuts[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(cuts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        bounds = np.append(starts, len(data)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        texts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self._learn(parts.dictionary.take(pa.array(new)))
            numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(map(texts.__getitem__, new.tolist()), numbers[new].tolist(), strict=True))
        numbers = numbers[parts.indices.to_numpy()]
        firsts, lengths = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(ends[-1]) + np.repeat(firsts - ends[:-1], lengths)
        return self.ids[places], ends[np.searchsorted(starts, rows)]
