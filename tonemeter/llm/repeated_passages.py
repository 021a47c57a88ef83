"""Remove passages that an earlier document already has.

The repeats are the deep nodes of a suffix tree over the words of all documents. The tree is never built as a whole:
suffixes are dealt into groups by their first words, and each group becomes one subtree in the memory of a task.
Rare first words make small groups, so one word is enough there; frequent ones are told apart by 2, 4, 8 or 13
words. How frequent prefixes are is estimated from one suffix in ``SPACING`` of every text. That only decides
how large groups get, never what is found.

A suffix is cut after 13 words, since nodes below that depth say nothing new: a longer repeat is a chain of such nodes,
and the words that they cover together are removed as one passage. A passage that occurs so often that even 13
words leave too large a group needs no tree. It is one node, and the smallest document id in it is combined inside
each task before anything is moved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.words import blocks, mix, window_hashes, word_hashes

DEPTH = 13
#: Lengths of the prefixes that suffixes are grouped by.
LENGTHS = (1, 2, 4, 8, DEPTH)
#: Depths at which a subtree branches: edges are hashes of all words down to there.
LEVELS = (4, DEPTH)
#: Suffixes in one group, on average. One takes 28 bytes.
GROUP = 500_000
#: One suffix in so many is counted to find frequent prefixes.
SPACING = 64
#: Frequent prefixes that tasks are told about, most frequent first: 8 MB. Only very large inputs have more.
MOST_PREFIXES = 1_000_000
#: Groups are handled in so many turns, which bounds the disk that a run needs.
TURNS = 5

SUFFIX = np.dtype([("edges", "<u8", len(LEVELS)), ("doc_id", "<i8"), ("place", "<i4")])

Batches = Iterator[pa.RecordBatch]


def _whole_suffixes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: word hashes, where suffixes of at least 13 words start, and their documents and places."""
    ids = batch.column("doc_id").to_numpy()
    for first, data, rows in blocks(batch.column("text")):
        words, bounds = word_hashes(data, rows)
        long_enough = np.maximum(np.diff(bounds) - DEPTH + 1, 0)
        texts = np.repeat(np.arange(len(long_enough)), long_enough)
        places = np.arange(len(texts)) - np.repeat(np.cumsum(long_enough) - long_enough, long_enough)
        yield words, bounds[texts] + places, ids[first + texts], places


def _sampled_prefixes(batches: Batches) -> Batches:
    """The prefixes of every length of one suffix in ``SPACING``."""
    for batch in batches:
        for words, starts, owners, places in _whole_suffixes(batch):
            chosen = starts[mix(owners.view(np.uint64) * np.uint64(1 << 24) + places.astype(np.uint64)) % np.uint64(SPACING) == 0]
            for length in LENGTHS:
                found = window_hashes(words, length)[chosen] if len(chosen) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length, np.int32)), pa.array(found.view(np.int64))], ["length", "prefix"])


def frequent_prefixes(texts: DataFrame, group: int) -> dict[int, np.ndarray]:
    """For each length, the sorted hashes of prefixes that would fill a quarter of a group or more."""
    counts = texts.mapInArrow(_sampled_prefixes, "length int, prefix long").groupBy("length", "prefix").count()
    rows = counts.where(F.col("count") * SPACING * 4 >= group).orderBy(F.desc("count"), "length", "prefix").limit(MOST_PREFIXES).toPandas()
    return {length: np.sort(rows.prefix[rows.length == length].to_numpy(np.int64).view(np.uint64)) for length in LENGTHS}


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _grouped_suffixes(frequent: dict[int, np.ndarray], groups: int, turn: int, turns: int) -> Callable[[Batches], Batches]:
    """The suffixes of the groups of one turn, packed into one row for each block of texts and group."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for words, starts, owners, places in _whole_suffixes(batch):
                if not len(starts):
                    continue
                # The shortest prefix that isn't frequent names the group.
                name, is_open = np.zeros(len(starts), np.uint64), np.arange(len(starts))
                for length in LENGTHS:
                    prefixes = window_hashes(words, length)[starts[is_open]]
                    name[is_open] = prefixes
                    is_open = is_open[_is_in(prefixes, frequent[length])]
                    if not len(is_open):
                        break
                number = (mix(name) % np.uint64(groups)).astype(np.int64)
                number[is_open] = -1
                chosen = np.flatnonzero((number >= 0) & (number % turns == turn))
                chosen = chosen[np.argsort(number[chosen], kind="stable")]
                rows = np.empty(len(chosen), SUFFIX)
                for level, depth in enumerate(LEVELS):
                    rows["edges"][:, level] = window_hashes(words, depth)[starts[chosen]]
                rows["doc_id"], rows["place"] = owners[chosen], places[chosen]
                found, first = np.unique(number[chosen], return_index=True)
                cuts = np.append(first, len(rows)).astype(np.int64) * SUFFIX.itemsize
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(cuts), pa.py_buffer(rows)])
                yield pa.RecordBatch.from_arrays([pa.array(found), packed.cast(pa.binary())], ["group", "suffixes"])

    return read


def deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share all 13 words with another one, in order of their node, and where each node starts.

    The subtree grows from its root. At each level the suffixes of a node are sorted by their next words and
    parted into its children; a child of a single suffix is a leaf, and nothing below it can repeat.
    """
    inside, node = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for level in range(len(LEVELS)):
        edge = suffixes["edges"][inside, level]
        order = np.lexsort((edge, node)) if level else np.argsort(edge)
        inside, node, edge = inside[order], node[order], edge[order]
        starts = np.ones(len(inside) + 1, bool)
        starts[1:-1] = (node[1:] != node[:-1]) | (edge[1:] != edge[:-1])
        branches = ~(starts[:-1] & starts[1:])
        inside, node = inside[branches], np.cumsum(starts[:-1])[branches]
    return inside, np.flatnonzero(np.diff(node, prepend=-1))


def _repeats_of_group(table: pa.Table) -> pa.Table:
    """Where the 13 words from a place on also start in a document with a smaller id."""
    suffixes = np.frombuffer(b"".join(table.column("suffixes").to_pylist()), SUFFIX)
    inside, starts = deep_nodes(suffixes)
    owners = suffixes["doc_id"][inside]
    if len(inside):
        earliest = np.repeat(np.minimum.reduceat(owners, starts), np.diff(starts, append=len(inside)))
        inside = inside[owners > earliest]
    found = suffixes[inside]
    return pa.table({"doc_id": pa.array(found["doc_id"].copy()), "place": pa.array(found["place"].copy())})


def _frequent_passages(passages: np.ndarray) -> Callable[[Batches], Batches]:
    """Every occurrence of the given 13-word prefixes."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for words, starts, owners, places in _whole_suffixes(batch):
                prefixes = window_hashes(words, DEPTH)[starts] if len(starts) else np.zeros(0, np.uint64)
                chosen = _is_in(prefixes, passages)
                columns = [prefixes[chosen].view(np.int64), owners[chosen], places[chosen].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["prefix", "doc_id", "place"])

    return read


def repeated_places(texts: DataFrame, space: Workspace, group: int = GROUP, turns: int = TURNS) -> DataFrame:
    """``doc_id, place`` of every 13-word window that also starts in a document with a smaller id."""
    # A word and the space after it take two characters at least, seven as a rule.
    letters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = turns * math.ceil((letters / 7 + 1) / (group * turns))
    frequent = frequent_prefixes(texts, group)
    found = None
    for turn in range(turns):
        packed = texts.mapInArrow(_grouped_suffixes(frequent, groups, turn, turns), "group long, suffixes binary")
        repeats = space.save(packed.groupBy("group").applyInArrow(_repeats_of_group, "doc_id long, place int"), f"repeats-{turn}")
        space.free()
        found = repeats if found is None else found.union(repeats)
    if len(frequent[DEPTH]):
        rows = texts.mapInArrow(_frequent_passages(frequent[DEPTH]), "prefix long, doc_id long, place int")
        nodes = space.save(rows.groupBy("prefix").agg(F.min("doc_id").alias("first")), "frequent-passages")
        found = found.union(rows.join(nodes, "prefix").where("doc_id > first").select("doc_id", "place"))
    return found


def _without_repeats(batches: Batches) -> Batches:
    """Drop the words covered by the prefixes that start at ``places``."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if places.is_valid:
                steps = np.zeros(len(words) + 1, np.int32)
                starts = np.unique(places.values.to_numpy())
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + DEPTH, -1)
                words = [word for word, cover in zip(words, np.cumsum(steps).tolist(), strict=False) if not cover]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(documents: DataFrame, space: Workspace, group: int = GROUP) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``documents``, whose ids are unique.

    A word goes if it lies in 13 consecutive words that also start in a document with a smaller id.
    All windows are judged on the input. ``text`` is what is left, joined by single spaces. A null
    text has no words; rows without an id are compared with nothing.
    """
    texts = documents.select("doc_id", "text")
    found = repeated_places(texts.where("doc_id IS NOT NULL"), space, group)
    places = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("places"))
    marked = texts.join(places, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "places")
    return marked.mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words kept."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), Workspace(spark, "repeated-passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
