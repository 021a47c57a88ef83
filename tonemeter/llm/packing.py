"""Pack tokenized documents into as few training sequences of a fixed length as one pass allows.

Documents are encoded, closed with an end token, and put into sequences whole; only longer ones are cut.
Each task keeps a fixed number of sequences open. A piece goes to the open sequence that it fills best. When
there is none and no more may be opened, the fullest one is closed. A bitset with one bit for each amount of
free space finds both. So memory doesn't depend on the number of documents.

What the tasks leave open at their end is packed once more in the same way, whole sequences as pieces.

Odd rows: a null or empty text is its end token alone. Repeated rows are packed each time. A very long text
is cut into full sequences and one shorter first piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.byte_tokens import ByteTokens
from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.words import blocks

SEQUENCE = 2048
END_TOKEN = 0
#: Sequences that a task keeps open.
OPEN = 512
#: Sequences left open that one task packs again.
LEFT_OPEN = 50_000


class OpenSequences:
    """Best-fit packing with a fixed number of open sequences."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most, self.count, self.opened = size, most, 0, 0
        self.spaces = 0  # bit n is set if an open sequence has n places free
        self.by_space: list[list[tuple[int, list]]] = [[] for _ in range(size + 1)]

    def _take(self, space: int) -> tuple[int, list]:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found

    def put(self, piece, length: int) -> list[tuple[int, list]]:
        """Place a piece; returns the sequences that this closes, as number and ``(piece, offset)`` list."""
        closed, fitting = [], self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number, pieces = self._take(space)
        else:
            space, number, pieces = self.size, self.opened, []
            self.opened += 1
            if self.count == self.most and length < self.size:
                closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
        pieces.append((piece, self.size - space))
        if space == length:
            closed.append((number, pieces))
        else:
            self.by_space[space - length].append((number, pieces))
            self.spaces |= 1 << (space - length)
            self.count += 1
        return closed

    def rest(self) -> list[tuple[int, list]]:
        """The sequences that are still open."""
        return [sequence for sequences in self.by_space for sequence in sequences]


def _packed(definition: str, size: int, most: int, end: int):
    """A function that encodes texts, cuts them into pieces and packs these."""

    def table(sequences: list[tuple[int, list]], closed: bool) -> pa.RecordBatch:
        base = TaskContext.get().partitionId() << 40
        rows = [(*piece, base + number, offset) for number, pieces in sequences for piece, offset in pieces]
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "closed"]
        return pa.RecordBatch.from_arrays([*[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], pa.array([closed] * len(rows), pa.bool_())], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequences = ByteTokens(definition), OpenSequences(size, most)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, data, rows in blocks(batch.column("text")):
                ids, bounds = tokens.encode(data, rows)
                closed = []
                for n in range(len(rows) - 1):
                    text = np.append(ids[bounds[n] : bounds[n + 1]], end).astype("<u4")
                    stop = len(text) % size or size
                    start = piece = 0
                    while start < len(text):
                        part = text[start:stop]
                        closed += sequences.put((names[first + n], piece, start, len(part), part.tobytes()), len(part))
                        start, stop, piece = stop, stop + size, piece + 1
                yield table(closed, True)
        yield table(sequences.rest(), False)

    return pack


def _packed_again(size: int, most: int):
    """A function that packs whole sequences, given as ``sequence_id`` and ``length``, into fuller ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, closed = OpenSequences(size, most), []
        for batch in batches:
            for number, length in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                closed += sequences.put(number, length)
        rows = [(piece, pieces[0][0], offset) for _, pieces in closed + sequences.rest() for piece, offset in pieces]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True)) or [()] * 3], ["_old", "_new", "_shift"])

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, space: Workspace, size: int = SEQUENCE, end: int = END_TOKEN, most: int = OPEN) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: one row for each piece of ``documents`` (``doc_id``, ``text``).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. ``tokenizer`` is the path
    of a byte-level BPE file of the ``tokenizers`` library, read once here. The pieces with equal
    ``sequence_id``, in order of ``offset``, are one training sequence.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, closed boolean"
    pieces = space.save(documents.select("doc_id", "text").mapInArrow(_packed(definition, size, most, end), schema), "pieces")
    open_ = space.save(pieces.where("NOT closed").groupBy("sequence_id").agg(F.sum("length").alias("length")), "left-open")
    tasks = max(1, -(-open_.count() // LEFT_OPEN))
    # The fullest first: small rests then find the gaps that are left.
    again = open_.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("length"), "sequence_id")
    again = space.save(again.mapInArrow(_packed_again(size, LEFT_OPEN), "_old long, _new long, _shift long"), "packed-again")
    moved = pieces.where("NOT closed").join(again, F.col("sequence_id") == F.col("_old"))
    moved = moved.select("doc_id", "piece", "start", "length", "ids", F.col("_new").alias("sequence_id"), (F.col("offset") + F.col("_shift")).alias("offset"))
    return pieces.where("closed").drop("closed").union(moved)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens, with a checksum of each piece's ids.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer, Workspace(spark, "packing"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
