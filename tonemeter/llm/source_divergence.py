"""How far the word use of each source is from that of other sources of its language, and by which terms.

A language keeps the terms that enough of its documents hold. Each source gives every kept term a smoothed
share of its words, in whole billionths. Two sources differ by the sum of the differences of these shares;
a source's own terms are those with a higher share than in its language as a whole.

1. Each task counts its terms. Terms are packed by their length: up to 8 bytes into one 64-bit number, up
   to 16 into two. These are sorted by radix, 16 bits at a time, and equal runs are counted. Longer terms
   go to one bucket for each length and are sorted as bytes. Spark adds up the tasks' counts.
2. Sources are compared in tiles of a bounded number of sources and terms, so neither a language with many
   sources nor one with many terms is ever in one task. Only terms that one of two sources uses are looked
   at; all others add the same difference.

Odd rows: null text, language and source count as empty ones, and the empty language and the empty source
are groups like others. Sources without a kept term take part with equal shares for all terms. Repeated rows
count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.terms import LETTERS, lowered, term_spans
from tonemeter.llm.words import blocks

#: Documents of a language that must hold a term for it to be kept.
LEAST_DOCUMENTS = 30
#: Added to every count, so that an unseen term has a share too.
SMOOTHING = 5
#: Own terms listed for each source.
OWN_TERMS = 50
#: Sources, and terms, that are compared at once.
TILE_SOURCES, TILE_TERMS = 256, 4096
#: Counted runs that a task holds before it merges them, and the most it keeps after that.
MERGE, KEEP = 1_000_000, 500_000


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several columns of unsigned numbers, the first one most important."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        digits = column.astype("<u8").view("<u2").reshape(-1, 4)
        for place in range(4):
            digit = digits[:, place]
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _run_starts(columns: list[np.ndarray]) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The terms as rows of ``width`` bytes, filled up with zeros. ``data`` must go on for ``width`` bytes after each start."""
    letters = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    letters[np.arange(width) >= lengths[:, None]] = 0
    return letters


def _unpacked(letters: np.ndarray) -> pa.Array:
    """Strings from rows of bytes that are filled up with zeros."""
    used = letters != 0
    bounds = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(letters), pa.py_buffer(bounds), pa.py_buffer(letters[used]))


class _Counts:
    """Counts by term and group of one bucket of packed terms, merged whenever many have come together."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = []
        self.size = 0

    def add(self, words: list[np.ndarray], group: np.ndarray, document: np.ndarray) -> None:
        """Count single terms; the documents of a group come in order."""
        order = radix_order([*words, group])
        keys = [column[order] for column in (*words, group)]
        new = _run_starts(keys)
        starts = np.flatnonzero(new)
        first = _run_starts([document[order]]) | new
        self._take([*[k[starts] for k in keys], np.diff(starts, append=len(new)), np.add.reduceat(first.astype(np.int64), starts)])

    def _take(self, part: list[np.ndarray]) -> None:
        self.parts.append(part)
        self.size += len(part[0])

    def merge(self) -> None:
        columns = [np.concatenate(x) for x in zip(*self.parts, strict=True)]
        order = radix_order(columns[:-2])
        columns = [column[order] for column in columns]
        starts = np.flatnonzero(_run_starts(columns[:-2]))
        self.parts, self.size = [], 0
        self._take([*[c[starts] for c in columns[:-2]], *[np.add.reduceat(c, starts) for c in columns[-2:]]])

    def taken(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """All terms as strings with group, occurrences and documents; nothing stays here."""
        self.merge()
        (*words, group, count, documents), self.parts, self.size = self.parts[0], [], 0
        letters = np.stack(words, axis=1).astype(">u8").view(np.uint8)
        return _unpacked(letters), group, count, documents


def _long_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray, document: np.ndarray) -> Iterator[tuple]:
    """Counts of terms over 16 bytes, from one byte-sorted bucket for each length."""
    for length in np.unique(lengths).tolist():
        here = np.flatnonzero(lengths == length)
        letters = np.lib.stride_tricks.sliding_window_view(data, length)[starts[here]].view(f"S{length}").ravel()
        order = np.lexsort((group[here], letters))
        keys = [letters[order], group[here][order]]
        new = _run_starts(keys)
        first = np.flatnonzero(new)
        documents = np.add.reduceat((_run_starts([document[here][order]]) | new).astype(np.int64), first)
        yield _unpacked(keys[0][first].view(np.uint8).reshape(-1, length)), keys[1][first], np.diff(first, append=len(new)), documents


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], int] = {}
    buckets = {8: _Counts(), 16: _Counts()}

    def batch_of(terms: pa.Array, group: np.ndarray, count: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
        names = list(groups)
        used, place = np.unique(group, return_inverse=True)
        lang, source = (pa.array([names[g][n] for g in used.tolist()], pa.string()).take(pa.array(place)) for n in (0, 1))
        return pa.RecordBatch.from_arrays([lang, source, terms, pa.array(count, pa.int64()), pa.array(documents, pa.int64())], ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        codes = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.uint64)
        for first, data, rows in blocks(batch.column("text")):
            data = np.concatenate([lowered(data), np.zeros(16, np.uint8)])
            starts, lengths, bounds = term_spans(data, rows, LETTERS)
            document = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
            group = codes[first + document]
            below = 0
            for width, counts in buckets.items():
                here = np.flatnonzero((lengths > below) & (lengths <= width))
                if len(here):
                    words = _packed(data, starts[here], lengths[here], width).view(">u8").astype(np.uint64)
                    counts.add(list(words.T), group[here], document[here])
                    if counts.size > MERGE:
                        counts.merge()
                        if counts.size > KEEP:
                            yield batch_of(*counts.taken())
                below = width
            here = np.flatnonzero(lengths > below)
            for found in _long_terms(data, starts[here], lengths[here], group[here], document[here]):
                yield batch_of(*found)
    for counts in buckets.values():
        if counts.size:
            yield batch_of(*counts.taken())
    # One row without a term for each group, so that groups without terms are known too.
    everyone = np.arange(len(groups))
    yield batch_of(pa.array([""] * len(groups), pa.string()), everyone, 0 * everyone, 0 * everyone)


def share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the whole billionths of ``(count + 5) / (total + 5 * terms)``, by long division with three digits a step."""
    whole, rest = total + SMOOTHING * terms, count + SMOOTHING
    result = F.lit(1).cast("long")
    for scale in (1_000_000, 1000, 1):
        result = result + scale * F.call_function("div", 1000 * rest, whole)
        rest = (1000 * rest) % whole
    return result


def _tile_differences(tile: pa.Table) -> pa.Table:
    """For pairs of sources of one tile: the summed differences beyond those of terms that neither uses."""
    lang, left, right = (tile.column(name)[0].as_py() for name in ("lang", "left", "right"))
    rows = tile.filter(pc.is_null(tile.column("term")))
    sources, base, own = rows.column("source").to_pylist(), rows.column("share").to_numpy(), rows.column("tile").to_numpy()
    place = {source: n for n, source in enumerate(sources)}
    rows = tile.filter(pc.is_valid(tile.column("term")))
    terms = rows.column("term").combine_chunks().dictionary_encode()
    terms = terms.chunk(0) if isinstance(terms, pa.ChunkedArray) else terms
    shares = np.repeat(base[:, None], len(terms.dictionary), axis=1)
    shares[[place[s] for s in rows.column("source").to_pylist()], terms.indices.to_numpy()] = rows.column("share").to_numpy()
    a, b, value = [], [], []
    for n in np.flatnonzero(own == left).tolist():
        others = np.flatnonzero(own == right)
        others = others[others > n] if left == right else others
        a += [sources[n]] * len(others)
        b += [sources[m] for m in others]
        value.append(np.abs(shares[others] - shares[n]).sum(axis=1) - shares.shape[1] * np.abs(base[others] - base[n]))
    value = np.concatenate([*value, np.zeros(0, np.int64)])
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def _pair_values(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for all pairs of sources of a language."""
    sizes = groups.groupBy("lang", "terms").agg(F.count("*").alias("_sources"))
    sizes = sizes.select("lang", F.ceil(F.col("_sources") / TILE_SOURCES).cast("int").alias("tiles"), F.ceil(F.col("terms") / TILE_TERMS).cast("int").alias("blocks"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int").alias("tile")
    bases = groups.join(sizes, "lang").where("blocks > 0")
    bases = bases.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), "tiles", tile, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    used = counts.join(sizes, "lang").select("lang", "source", "term", "share", "tiles", tile, F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    rows = bases.union(used).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select("lang", "source", "term", "share", "tile", "block", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))
    found = rows.groupBy("lang", "block", "left", "right").applyInArrow(_tile_differences, "lang string, a string, b string, value long")
    found = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    found = found.union(found.select("lang", "b", "a", "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("_base"))
    pairs = groups.join(others, "lang").where("source <> item").join(found.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"), ["lang", "source", "item"], "left")
    unused = F.col("terms") * F.abs(F.col("base") - F.col("_base"))
    return pairs.select("lang", "source", "item", F.coalesce(unused + F.coalesce("value", F.lit(0)), F.lit(0)).alias("value"))


def source_divergence(documents: DataFrame, space: Workspace, least_documents: int = LEAST_DOCUMENTS, own_terms: int = OWN_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of ``documents`` (``text``, ``lang``, ``source``).

    ``part`` is ``pair``, with another source as ``item``, or ``term``, with one of the source's own terms.
    Ranks go by falling value, then by ``item``.
    """
    filled = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source")]
    found = documents.select(*filled).mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    found = space.save(found, "counts")
    kept = found.where("term <> ''").groupBy("lang", "term").agg(F.sum("documents").alias("_held")).where(F.col("_held") >= least_documents)
    kept = space.save(kept.select("lang", "term"), "kept")
    counts = space.save(found.join(kept, ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "kept-counts")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = found.where("term = ''").select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    base = F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(0)
    groups = space.save(groups.withColumn("base", base), "groups")
    counts = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    counts = space.save(counts, "shares")

    whole = groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang")
    whole = whole.select("lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("whole"))
    own = counts.join(whole, ["lang", "term"]).where("share > whole")
    own = own.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("whole")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    own = own.withColumn("rank", rank).where(F.col("rank") <= own_terms)
    pairs = _pair_values(groups, counts).withColumn("rank", rank)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(own.select(*columns("term")))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all of ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"), Workspace(spark, "source-divergence"))
