"""Groups of near-duplicate documents, found with an LSH forest.

Two texts are linked when at least three quarters of their distinct five-word shingles are common.

1. Texts with equal shingle sets are one class; only its smallest id goes on.
2. Every class gets 64 minimum hashes, read as 16 sorted orders (trees). Classes with a common prefix
   in one order form a region. Depth adapts to each region: where many share a prefix, it is made
   longer until few enough remain to compare with one another.
3. Inside a region, signatures pick candidates. Each class is first checked against the member most
   like the others, so a group of thousands of near copies joins up with about one check for each.
   Those left apart are checked against the members most like them, and last, every candidate pair
   that is still in two components is checked, picked by a finer signature.
4. A longer prefix can part two texts that are alike. So where a region was too large at the shortest
   prefix, its members are checked against the one with the most links, and whatever then stays
   outside the region's largest component meets the others by an exact join: two sets that share
   three quarters of their shingles also share one of the rarest quarter of each.
5. All checks compare full shingle sets. Components of the links give the groups.

Texts without words have no shingles and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.components import component_roots
from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.words import blocks, shingle_sets, word_hashes

SHINGLE = 5
TREES = 16
TREE_HASHES = 4
HASHES = TREES * TREE_HASHES
#: Further hashes, of which one byte each is kept, to tell which open pairs can reach the threshold.
FINE_HASHES = 192
#: Common prefix lengths at which regions form; the last one is cut into blocks if it is still too large.
DEPTHS = (2, 3, 4, 6, 8)
#: Most classes that are compared with one another in one region.
REGION = 512
#: Counters that tell rare shingles from common ones; two shingles may share one.
COUNTERS = 1 << 18
#: Agreeing hashes, of 64, from which a pair is checked. A pair at the threshold agrees in 48 on average.
LEAST_AGREEING = 34
#: The same for all 256 hashes, where a pair at the threshold agrees in 192.
LEAST_AGREEING_FINE = 168

_FACTORS = np.random.default_rng(17).integers(0, 2**63, HASHES + FINE_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The minimum hashes of a non-empty set, as 32-bit numbers."""
    lowest = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for first in range(0, len(shingles), 256):
        lowest = np.minimum(lowest, (shingles[first : first + 256, None] * _FACTORS).min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, rows in blocks(batch.column("text")):
            counts, classes, hashes, short = [], [], [], []
            for shingles in shingle_sets(*word_hashes(data, rows, fold_case=True), SHINGLE):
                counts.append(len(shingles))
                classes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signature = minimum_hashes(shingles) if len(shingles) else np.zeros(0, np.uint32)
                hashes.append(signature[:HASHES].tobytes())
                short.append(signature.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(counts)),
                    pa.array(counts, pa.int64()), pa.array(classes, pa.binary()),
                    pa.array(hashes, pa.binary()), pa.array(short, pa.binary()),
                ],
                ["doc_id", "n_shingles", "class", "hashes", "short"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, rows in blocks(batch.column("text")):
            sets = list(shingle_sets(*word_hashes(data, rows, fold_case=True), SHINGLE))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(bounds), values)],
                ["id", "shingles"],
            )


def _prefix(tree: Column, depth: int) -> Column:
    """Hash of the first ``depth`` numbers in the order of one tree; orders run on into the next tree's numbers."""
    width = 4 * TREE_HASHES
    return F.xxhash64(tree, F.expr(f"substring(concat(hashes, hashes), tree * {width} + 1, {4 * depth})"))


def regions(classes: DataFrame, space: Workspace) -> tuple[DataFrame, DataFrame | None]:
    """``region, id``: the classes to compare with one another, at most about ``REGION`` in each region.

    Second, ``region, id`` of the regions that were larger than that at the shortest prefix, or None.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    members = classes.select("id", "hashes", trees).select("id", "tree", _prefix(F.col("tree"), DEPTHS[0]).alias("region"))
    sizes = members.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    found = space.save(members.join(sizes, "region"), "regions-short")
    small, crowded = found.where(F.col("n") <= REGION).select("region", "id"), found.where(F.col("n") > REGION)
    if crowded.isEmpty():
        return small, None
    longer = F.explode(F.array(*[F.struct(F.lit(depth).alias("depth"), _prefix(F.col("tree"), depth).alias("region")) for depth in DEPTHS[1:]]))
    members = crowded.select("id", "tree").join(classes.select("id", "hashes"), "id").select("id", "tree", longer.alias("at")).select("id", "tree", "at.*")
    members = space.save(members, "prefixes-long")
    sizes = members.groupBy("region").agg(F.count("*").alias("n"), F.min("id").alias("pivot"))
    # The shortest prefix that few enough share; the same for all that share it.
    fits = (F.col("n") <= REGION) | (F.col("depth") == DEPTHS[-1])
    chosen = members.join(sizes, "region").where(fits).groupBy("id", "tree").agg(F.min(F.struct("depth", "region", "n", "pivot")).alias("at"))
    chosen = chosen.select("id", "tree", "at.*").where("n > 1")
    # Members that agree to the end are nearly equal. The pivot joins every block, so the blocks hang together.
    count = F.ceil(F.col("n") / REGION).cast("int")
    block = F.pmod(F.xxhash64("id", "tree"), count).cast("int")
    places = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), count - 1)).otherwise(F.array(block))
    cut = chosen.select("region", "id", F.explode(places).alias("block"))
    return small.union(cut.select(F.xxhash64("region", "block").alias("region"), "id")), crowded.select("region", "id")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, set sizes, components and signatures of one region at a time, from batches sorted by region."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        short = batch.column("short")
        _, bounds, data = short.buffers()
        first, last = np.frombuffer(bounds, np.int32)[[short.offset, short.offset + batch.num_rows]]
        signatures = np.frombuffer(data, np.uint8)[first:last].reshape(batch.num_rows, -1)
        region, ids, counts, component = (batch.column(c).to_numpy() for c in ("region", "id", "n_shingles", "component"))
        cuts = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1).tolist(), len(region)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            piece = tuple(x[start:stop] for x in (region, ids, counts, component, signatures))
            if held and held[0][0][0] != piece[0][0]:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))[1:]
                held = []
            held.append(tuple(x.copy() for x in piece) if stop == len(region) else piece)
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))[1:]


def _agreeing(counts: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Number of agreeing hashes of all pairs in a region; 0 where the sizes alone rule a link out."""
    agreeing = np.zeros((len(short), len(short)), np.uint8)
    for column in np.ascontiguousarray(short[:, :HASHES].T):
        agreeing += column[:, None] == column
    sizes = counts.astype(np.float64)
    agreeing[100 * np.minimum(sizes[:, None], sizes) < 75 * np.maximum(sizes[:, None], sizes)] = 0
    np.fill_diagonal(agreeing, 0)
    return agreeing


def _pairs(a: list[np.ndarray], b: list[np.ndarray], weight: list[np.ndarray]) -> pa.RecordBatch:
    joined = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b, weight)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in joined], ["a", "b", "weight"])


def _central_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member with the most central member that it resembles."""
    a, b, weight = [], [], []
    for ids, counts, _, short in _runs(batches):
        alike = _agreeing(counts, short)
        close = alike >= 44
        degrees = close.sum(axis=1)
        free = degrees > 0
        for centre in np.argsort(-degrees, kind="stable").tolist():
            if free[centre]:
                free[centre] = False
                others = np.flatnonzero(close[centre] & free)
                free[others] = False
                a.append(ids[others])
                b.append(np.full(len(others), ids[centre]))
                weight.append(degrees[centre] * 100 + alike[centre, others].astype(np.int64))
        if len(a) > 5000:
            yield _pairs(a, b, weight)
            a, b, weight = [], [], []
    yield _pairs(a, b, weight)


def _closest_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member outside the largest component of its region with the member of another one that is most like it."""
    for ids, counts, component, short in _runs(batches):
        names, sizes = np.unique(component, return_counts=True)
        if len(names) > 1:
            alike = _agreeing(counts, short)
            alike[component[:, None] == component] = 0
            closest = alike.argmax(axis=1)
            agreeing = alike[np.arange(len(ids)), closest]
            a = np.flatnonzero((component != names[sizes.argmax()]) & (agreeing >= LEAST_AGREEING))
            if len(a):
                yield _pairs([ids[a]], [ids[closest[a]]], [agreeing[a]])


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All candidate pairs whose members are still in two components."""
    for ids, counts, component, short in _runs(batches):
        if (component != component[0]).any():
            alike = _agreeing(counts, short)
            alike[component[:, None] == component] = 0
            a, b = np.nonzero(np.triu(alike >= LEAST_AGREEING))
            for first in range(0, len(a), 4096):
                left, right = a[first : first + 4096], b[first : first + 4096]
                agreeing = (short[left] == short[right]).sum(axis=1)
                left, right = left[agreeing >= LEAST_AGREEING_FINE], right[agreeing >= LEAST_AGREEING_FINE]
                yield _pairs([np.maximum(ids[left], ids[right])], [np.minimum(ids[left], ids[right])], [left])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("_a", "_b"))
    counted = both.select("a", "b", common.alias("common"), (F.size("_a") + F.size("_b")).alias("total"))
    return counted.where("100 * common >= 75 * (total - common)").select("a", "b")


def _hub_pairs(crowded: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Each member of a crowded region with the region's member that has the most links, unless both are joined already."""
    degrees = links.groupBy("b").agg(F.count("*").alias("degree")).withColumnRenamed("b", "id")
    hubs = crowded.join(degrees, "id").groupBy("region").agg(F.max(F.struct("degree", "id")).alias("hub"))
    pairs = _with_component(crowded.join(hubs.select("region", F.col("hub.id").alias("hub")), "region").select("id", "hub"), roots)
    hub_roots = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    pairs = pairs.join(hub_roots, "hub", "left").where("component <> coalesce(hub_root, hub)")
    return pairs.select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _with_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("root", "id")).drop("node", "root")


def _counters(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) % np.uint64(COUNTERS)


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(_counters(batch.column("shingles").flatten().to_numpy()).astype(np.int64), minlength=COUNTERS)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["counter", "n"])


def _rarest_quarter(ranks: np.ndarray):
    """A function that gives each set's rarest shingles, of which any set that is alike enough has at least one among its own."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths = [np.zeros(0, np.int64)], []
            for values in batch.column("shingles"):
                shingles = values.values.to_numpy()
                count = len(shingles) - -(-75 * len(shingles) // 100) + 1
                kept.append(shingles[np.lexsort((shingles, ranks[_counters(shingles)]))[:count]])
                lengths.append(count)
            lengths = np.array(lengths, np.int64)
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            names = ["id", "component", "apart", "size"]
            columns = [pa.array(np.concatenate(kept)), pa.array(place), *[batch.column(c).take(pa.array(rows)) for c in names]]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "place", *names])

    return rarest


def _rare_pairs(crowded: DataFrame, roots: DataFrame, sets: DataFrame, space: Workspace) -> DataFrame | None:
    """Pairs of crowded members in two components that share a rare shingle, one of them outside its region's largest component."""
    members = space.save(_with_component(crowded, roots), "crowded-members")
    sizes = members.groupBy("region", "component").agg(F.count("*").alias("n")).groupBy("region")
    main = sizes.agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    members = members.join(main.select("region", "main.component", F.lit(True).alias("_open")).withColumnRenamed("component", "main"), "region")
    members = members.groupBy("id", "component").agg(F.max(F.col("component") != F.col("main")).alias("apart"))
    members = space.save(members.join(sets, "id").withColumn("size", F.size("shingles")), "crowded-sets")
    if members.isEmpty():
        return None
    counts = members.select("shingles").mapInArrow(_shingle_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    ranks = np.zeros(COUNTERS, np.int64)
    for row in counts.collect():
        ranks[row["counter"]] = row["n"]
    rare = members.mapInArrow(_rarest_quarter(ranks), "shingle long, place long, id long, component long, apart boolean, size int")
    rare = space.save(rare, "crowded-rare")
    left = rare.where("apart").select("shingle", F.col("id").alias("a"), F.col("component").alias("_a"), (F.col("size") - F.col("place")).alias("_m"), F.col("size").alias("m"))
    right = rare.select("shingle", F.col("id").alias("b"), F.col("component").alias("_b"), (F.col("size") - F.col("place")).alias("_n"), F.col("size").alias("n"))
    # From the first common shingle on, both sets must have enough left to share three quarters of their union.
    return left.join(right, "shingle").where("_a <> _b AND 175 * least(_m, _n) >= 75 * (m + n)").select("a", "b")


def near_duplicate_groups(documents: DataFrame, space: Workspace) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id of the group; the row with that id is kept. Repeated rows get
    equal results.
    """
    schema = "doc_id long, n_shingles long, class binary, hashes binary, short binary"
    signed = space.save(documents.select("doc_id", "text").mapInArrow(_signatures, schema), "signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "hashes", "short")).alias("first")
    classes = space.save(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class").agg(first)
        .select("class", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.hashes", "first.short"),
        "classes",
    )
    places, crowded = regions(classes, space)
    places = space.save(places, "regions")
    shared = places.select("id") if crowded is None else places.select("id").union(crowded.select("id"))
    shared = shared.distinct()
    sets = space.save(
        documents.select("doc_id", "text").join(shared, F.col("doc_id") == F.col("id"), "left_semi")
        .mapInArrow(_sets, "id long, shingles array<long>"),
        "sets",
    )
    short = F.substring("short", 1, HASHES).alias("short")
    roots = links = None
    for name, function in (("central", _central_pairs), ("closest", _closest_pairs), ("open", _open_pairs)):
        members = places.join(classes.select("id", "n_shingles", "short" if name == "open" else short), "id")
        members = members.withColumn("component", F.col("id")) if roots is None else _with_component(members, roots)
        members = members.select("region", "id", "n_shingles", "short", "component")
        pairs = members.repartition("region").sortWithinPartitions("region").mapInArrow(function, "a long, b long, weight long")
        if name != "open":
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("weight", "b")).alias("b"))
        pairs = pairs.select("a", "b")
        if crowded is not None and name != "central":
            more = _hub_pairs(crowded, links, roots) if name == "closest" else _rare_pairs(crowded, roots, sets, space)
            pairs = pairs if more is None else pairs.union(more)
        pairs = space.save(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct() if name == "open" else pairs.distinct(), f"{name}-pairs")
        links = _linked(pairs, sets)
        if roots is not None:
            links = links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        links = space.save(links, f"{name}-links")
        space.free()
        roots = component_roots(links, space, f"{name}-components")
    groups = space.save(
        classes.select("class", "id").join(roots, F.col("id") == F.col("node"), "left")
        .select("class", F.coalesce("root", "id").alias("group")),
        "groups",
    )
    return (
        signed.select("doc_id", "n_shingles", "class").join(groups, "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), Workspace(spark, "near-duplicates"))


def keep_one_of_each_group(documents: DataFrame, space: Workspace) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id."""
    dropped = near_duplicate_groups(documents, space).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    dropped = space.save(dropped.distinct(), "dropped")
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("_row"))
    return rows.join(dropped, F.col("_row.doc_id") == F.col("_dropped"), "left_anti").select("_row.*")
