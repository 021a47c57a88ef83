"""The documents that match each query best, found by reading impact-sorted lists from the top.

A term's weight falls with the share of documents that hold it; its impact in a document grows with its
occurrences there and falls with the document's length. A document's score is the sum of its impacts.
All of it is whole numbers, so equal documents get equal scores on every machine.

1. Every text is cut into terms once. Blocks of texts keep, for the terms that queries ask for, the
   documents that hold them and how often: an index that is written as a table.
2. The counts of all blocks add up to the statistics of the whole collection.
3. Each task puts its blocks' documents into one list for each term, highest impact first, and reads
   the lists of a query side by side. What a document has shown so far is its lower bound; the next
   impacts of the lists in which it has not shown up are what it can still gain. Documents that cannot
   reach the best are left out, and reading goes on until all others have their final scores.
4. The best of all tasks are ranked once more for each query.

No list is ever in one task as a whole, and nothing but the statistics of the queries' own terms comes to
the driver. Queries are handled in blocks of ``QUERIES``, each of which visits all documents.

Odd rows: a null or empty text has no terms and is never found. Repeated document rows are documents of
their own. Documents without an id count in the statistics, but are not returned. Rows with the same
query id are one query with the terms of all of them; a query without terms finds nothing. Terms are told
apart by 64-bit hashes of the queries' terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.terms import LETTERS_AND_DIGITS, lowered, term_hashes, term_spans
from tonemeter.llm.words import blocks

#: Documents returned for each query.
BEST = 50
#: Queries handled in one pass over the documents.
QUERIES = 1000
#: Index entries that a task reads lists from at once.
ENTRIES = 2_000_000
#: Entries read from each list in the first turn; every turn doubles them.
FIRST_READ = 256

INDEX = "ids array<long>, sizes array<int>, document array<int>, term array<int>, times array<int>"


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The term hashes of each text, in order."""
    for _, data, rows in blocks(texts):
        data = lowered(data)
        starts, lengths, bounds = term_spans(data, rows, LETTERS_AND_DIGITS)
        yield from np.split(term_hashes(data, starts, lengths), bounds[1:-1])


def _indexed(vocabulary: np.ndarray):
    """A function that turns texts into one index row for each block, with the terms of ``vocabulary`` only."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in blocks(batch.column("text")):
                data = lowered(data)
                starts, lengths, bounds = term_spans(data, rows, LETTERS_AND_DIGITS)
                hashes = term_hashes(data, starts, lengths)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[term] == hashes)
                document = np.searchsorted(bounds, known, "right") - 1
                keys, times = np.unique(document * len(vocabulary) + term[known], return_counts=True)
                ids = batch.column("doc_id").slice(first, len(rows) - 1)
                columns = [ids, np.diff(bounds), keys // len(vocabulary), keys % len(vocabulary), times]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int64() if x is ids else pa.int32())) for x in columns]
                yield pa.RecordBatch.from_arrays(lists, ["ids", "sizes", "document", "term", "times"])

    return index


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; as term -1 the documents with any term, as term -2 all terms of all documents."""
    counts = np.zeros(0, np.int64)
    some = total = 0
    for batch in batches:
        found = np.bincount(batch.column("term").flatten().to_numpy(), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
        sizes = batch.column("sizes").flatten().to_numpy()
        some, total = some + int((sizes > 0).sum()), total + int(sizes.sum(dtype=np.int64))
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *range(len(counts))], pa.int32()), pa.array([some, total, *counts.tolist()], pa.int64())], ["term", "n"])


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], count: int, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and final scores of the ``most`` best of ``count`` documents and all that tie with the last.

    ``lists`` has the documents and impacts of each term, highest impact first. Scores below ``least`` don't matter.
    """
    lower, seen = np.zeros(count, np.int64), np.zeros((len(lists), count), bool)
    coming = np.zeros(len(lists), np.int64)
    open_, read, step = np.arange(count), 0, FIRST_READ
    while True:
        for n, (documents, impacts) in enumerate(lists):
            now = documents[read : read + step]
            lower[now] += impacts[read : read + step]
            seen[n, now] = True
            coming[n] = impacts[read + step] if read + step < len(impacts) else 0
        read, step = read + step, 2 * step
        upper = lower[open_]
        for n in np.flatnonzero(coming):
            upper += np.where(seen[n, open_], 0, coming[n])
        if len(open_) > most:
            least = max(least, int(np.partition(lower[open_], -most)[-most]))
        stays = upper >= max(least, 1)
        open_, upper = open_[stays], upper[stays]
        if (upper == lower[open_]).all():
            return open_, lower[open_]


def _found(queries: list[np.ndarray], weights: np.ndarray, some: int, total: int, most: int):
    """A function that searches index rows for the best documents of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        held, entries = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                held.append([column[row].values for column in batch.columns])
                entries += len(held[-1][2]) + len(held[-1][0])
                if entries > ENTRIES:
                    _search(held, best)
                    held, entries = [], 0
        if held:
            _search(held, best)
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()), *[pa.array(np.concatenate([b[n] for b in best]), pa.int64()) for n in (0, 1)]],
            ["query", "doc_id", "score"],
        )

    def _search(held: list, best: list) -> None:
        counts = np.array([len(x[0]) for x in held])
        ids = pa.concat_arrays([x[0] for x in held])
        named = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        lengths = np.array([50 + 50 * n * some // total if total else 0 for x in held for n in x[1].to_pylist()], np.int64)
        document = np.concatenate([x[2].to_numpy() for x in held]) + np.repeat(np.cumsum(counts) - counts, [len(x[2]) for x in held])
        term, times = (np.concatenate([x[n].to_numpy() for x in held]).astype(np.int64) for n in (3, 4))
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * lengths[document]))
        order = np.lexsort((-impact, term))
        order = order[named[document[order]]]
        document, impact = document[order], impact[order]
        bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
        for n, terms in enumerate(queries):
            lists = [(document[bounds[t] : bounds[t + 1]], impact[bounds[t] : bounds[t + 1]]) for t in terms if bounds[t] < bounds[t + 1]]
            if lists:
                least = int(best[n][1][-1]) if len(best[n][1]) == most else 0
                found, scores = best_documents(lists, len(ids), most, least)
                found, scores = np.concatenate([best[n][0], ids[found]]), np.concatenate([best[n][1], scores])
                first = np.lexsort((found, -scores))[:most]
                best[n] = found[first], scores[first]

    return search


def _search_block(documents: DataFrame, items: list, space: Workspace, name: str, most: int) -> DataFrame:
    """``query, doc_id, score`` of a bounded number of queries; ``query`` is the place in ``items``."""
    hashes = [np.unique(np.concatenate([*text_terms(pa.array(item["texts"], pa.string())), np.zeros(0, np.uint64)])) for item in items]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    schema = "query int, doc_id long, score long"
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], schema)
    index = space.save(documents.select("doc_id", "text").mapInArrow(_indexed(vocabulary), INDEX), f"index-{name}")
    counts = index.mapInArrow(_statistics, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in counts.collect()}
    some, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * some + 2) / (2 * counts.get(n, 0) + 1))) for n in range(len(vocabulary))]
    queries = [np.searchsorted(vocabulary, h) for h in hashes]
    return index.mapInArrow(_found(queries, np.array(weights, np.int64), some, total, most), schema)


def ranked_search(documents: DataFrame, queries: DataFrame, space: Workspace, most: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents for each row of ``queries`` (``item_id``, ``text``).

    Equal scores rank by ascending ``doc_id``.
    """
    spark = documents.sparkSession
    items = queries.groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    parts = max(1, math.ceil(items.count() / QUERIES))
    result = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        found = _search_block(documents, block, space, str(part), most)
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(block)], "query int, item_id " + queries.schema["item_id"].dataType.simpleString())
        found = found.join(names, "query").select("item_id", "doc_id", "score")
        result = found if result is None else result.union(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that are most like each item of ``benchmark``, to find test passages in training data."""
    documents, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return ranked_search(documents, items, Workspace(spark, "ranked-search"))
