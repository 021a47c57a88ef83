"""Unigram piece model: encode texts by the most likely split into pieces, and decode them again.

Pieces stand in a double-array trie over their UTF-8 bytes, with a log score each. The Viterbi search
runs over many words at once in numpy: first every place of every word walks down the trie, then the
best split is extended place by place. A character that no piece covers falls back to its bytes.

Spaces belong to the piece that follows them (files write them as U+2581), and one is put before the
text. No piece continues past the start of the next run of spaces, so words are split independently,
and each distinct word of a batch only once. Decoding gives back exactly the encoded text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonemeter.llm.shared import read_table

MARK = "▁"
_WORD = re.compile(r" *[^ \n]+| +|\n")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>$")
#: Distinct words whose split is remembered; then the memory starts anew.
REMEMBERED = 300_000
#: A byte-fallback character scores this much less than the rarest piece.
FALLBACK_PENALTY = 10.0


class DoubleArrayTrie:
    """Byte strings in two arrays: from state ``s``, byte ``c`` leads to ``base[s] + c``, if ``check`` there says ``s``."""

    def __init__(self, keys: list[bytes], values: list[int]) -> None:
        order = sorted(range(len(keys)), key=keys.__getitem__)
        keys, values = [keys[i] for i in order], [values[i] for i in order]
        size = 4 * sum(map(len, keys)) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.check[0] = 0
        open_nodes = [(0, 0, len(keys), 0)]
        hints = [1, 1]
        while open_nodes:
            state, first, last, depth = open_nodes.pop()
            if first < last and len(keys[first]) == depth:
                self.value[state] = values[first]
                first += 1
            if first == last:
                continue
            letters = np.array([keys[i][depth] for i in range(first, last)])
            starts = np.flatnonzero(np.diff(letters, prepend=-1))
            children = letters[starts]
            base = self._room(children, hints)
            self.base[state] = base
            self.check[base + children] = state
            bounds = [*(starts + first).tolist(), last]
            for child, a, b in zip((base + children).tolist(), bounds[:-1], bounds[1:], strict=True):
                open_nodes.append((child, a, b, depth + 1))
        used = int(np.flatnonzero(self.check >= 0).max()) + 257
        self.base, self.check, self.value = self.base[:used], self.check[:used], self.value[:used]

    def _room(self, children: np.ndarray, hints: list[int]) -> int:
        """A base from which all children fall on free places. ``hints`` keeps where to look for one child, and for several."""
        several = int(len(children) > 1)
        first = hints[several]
        while True:
            places = first + np.flatnonzero(self.check[first : first + 1024] < 0)
            bases = places[places > children[0]] - children[0]
            fits = np.flatnonzero((self.check[bases[:, None] + children] < 0).all(axis=1))
            if len(fits):
                return int(bases[fits[0]])
            first += 1024
            hints[several] = first

    def matches(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys that begin at ``starts`` and end by ``limits``: start, length and value of each."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        state, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            inside = starts + length < limits
            starts, limits, state = starts[inside], limits[inside], state[inside]
            target = self.base[state] + data[starts + length]
            known = self.check[target] == state
            starts, limits, state = starts[known], limits[known], target[known].astype(np.int64)
            length += 1
            ends = self.value[state] >= 0
            found.append((starts[ends], np.full(int(ends.sum()), length), self.value[state[ends]].astype(np.int64)))
        starts, lengths, values = zip(*found, strict=True)
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(values)


class PieceModel:
    """Pieces by id, with log scores. ``pieces`` use U+2581 for a space; ``<0x..>`` stand for single bytes."""

    def __init__(self, pieces: list[str], scores: list[float]) -> None:
        bytes_found = {int(m[1], 16): i for i, piece in enumerate(pieces) if (m := _BYTE.match(piece))}
        if len(bytes_found) != 256:
            raise ValueError("the model has no piece for some byte")
        self.byte_ids = np.array([bytes_found[b] for b in range(256)], np.int32)
        self.scores = np.array(scores, np.float64)
        self.contents = [piece.replace(MARK, " ").encode() for piece in pieces]
        usable = [i for i, score in enumerate(scores) if np.isfinite(score) and i not in set(self.byte_ids.tolist())]
        if any(b" " in self.contents[i].lstrip(b" ") for i in usable):
            raise ValueError("a piece continues past a space")
        self.trie = DoubleArrayTrie([self.contents[i] for i in usable], usable)
        self.fallback = float(self.scores[usable].min()) - FALLBACK_PENALTY
        for byte, piece in enumerate(self.byte_ids.tolist()):
            self.contents[piece] = bytes([byte])
        self.memory: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": {}}

    def split_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of the best split of each non-empty word."""
        encoded = [word.encode() for word in words]
        data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        sizes = np.array([len(e) for e in encoded])
        firsts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(words)), sizes)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        ends_of_letters = np.append(starts[1:], len(data))
        limits = (firsts + sizes)[owner[starts]]
        begin, length, piece = self.trie.matches(data, starts, limits)
        score = self.scores[piece]
        single = np.zeros(len(data), bool)
        letter_length = np.zeros(len(data), np.int64)
        letter_length[starts] = ends_of_letters - starts
        single[begin[length == letter_length[begin]]] = True
        missing = starts[~single[starts]]
        begin, length = np.concatenate([begin, missing]), np.concatenate([length, letter_length[missing]])
        piece = np.concatenate([piece, np.full(len(missing), -1)])
        score = np.concatenate([score, np.full(len(missing), self.fallback)])

        # Each word has one node more than bytes. Steps are taken in order of their end, then length.
        source = begin + owner[begin]
        target = source + length
        offset = begin + length - firsts[owner[begin]]
        order = np.lexsort((length, offset))
        source, target, score, piece, length, begin = (x[order] for x in (source, target, score, piece, length, begin))
        turns = np.flatnonzero(np.diff(offset[order] * (int(length.max()) + 1) + length, prepend=-1))
        best, back = np.full(len(data) + len(words), -np.inf), np.full(len(data) + len(words), -1)
        roots = firsts + np.arange(len(words))
        best[roots] = 0
        for a, b in zip(turns.tolist(), [*turns[1:].tolist(), len(order)], strict=True):
            reached = best[source[a:b]] + score[a:b]
            better = np.flatnonzero(reached > best[target[a:b]])
            best[target[a:b][better]], back[target[a:b][better]] = reached[better], a + better

        node, word, steps = roots + sizes, np.arange(len(words)), []
        while len(word):
            step = back[node]
            steps.append((word, step))
            node = source[step]
            more = node > roots[word]
            node, word = node[more], word[more]
        word = np.concatenate([w for w, _ in steps])
        step = np.concatenate([s for _, s in steps])
        order = np.lexsort((begin[step], word))
        word, step = word[order], step[order]
        copies = np.where(piece[step] < 0, length[step], 1)
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = np.repeat(piece[step], copies)
        raw = self.byte_ids[data[np.minimum(np.repeat(begin[step], copies) + place, len(data) - 1)]]
        ids = np.where(ids < 0, raw, ids).astype(np.int32)
        return np.split(ids, np.cumsum(np.bincount(word, copies, len(words)).astype(np.int64))[:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty text."""
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.memory) > REMEMBERED:
            self.memory.clear()
        new = sorted({word for words in split for word in words} - self.memory.keys(), key=len)
        for first in range(0, len(new), 20_000):
            some = new[first : first + 20_000]
            self.memory.update(zip(some, (ids.tobytes() for ids in self.split_words(some)), strict=True))
        return [np.frombuffer(b"".join(map(self.memory.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded. Ids of other origin may give invalid characters, which are replaced."""
        return b"".join(map(self.contents.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def load_model(path: str | None = None) -> PieceModel:
    """The pieces of a ``.model`` file; without a path, ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.

    Files of merge models order pieces by rank instead of giving log scores. By Zipf's law a piece's
    frequency falls as one over its rank, so the log score is taken as minus the logarithm of the rank.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(file.get_piece_size())
    unused = [file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i) for i in ids]
    scores = [-np.inf if no else file.get_score(i) for i, no in zip(ids, unused, strict=True)]
    usable = [i for i in ids if np.isfinite(scores[i])]
    if all(scores[i].is_integer() for i in usable):
        total = np.log(np.sum(1 / np.arange(1, len(usable) + 1)))
        for rank, i in enumerate(sorted(usable, key=lambda i: (-scores[i], i)), 1):
            scores[i] = -np.log(rank) - total
    return PieceModel([file.id_to_piece(i) for i in ids], scores)


def _encoder(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                split = model.encode(texts)
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids in split])]).astype(np.int32))
                same = [model.decode(ids) == text for ids, text in zip(split, texts, strict=True)]
                ids = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(split)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array([len(x) for x in split], pa.int64()), pa.array(same)],
                    ["doc_id", "pieces", "n_pieces", "restored"],
                )

    return read


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every row; ``restored`` tells that decoding gave the text back.

    A null or empty text has no pieces. Repeated rows stay repeated.
    """
    schema = "doc_id long, pieces array<int>, n_pieces long, restored boolean"
    return documents.select("doc_id", "text").mapInArrow(_encoder(model), schema)


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The pieces of every document, encoded with the model file ``model``."""
    return encode_documents(read_table(spark, folder, "documents"), load_model(model))
