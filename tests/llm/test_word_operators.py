"""Near duplicates, repeated passages, quality rules and fingerprints against plain Python versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tonemeter.llm import fingerprints, near_duplicates, quality_rules, repeated_passages
from tonemeter.llm.components import component_roots
from tonemeter.llm.shared import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def shingles(text):
    words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_pairs(rows):
    sets = {row[0]: shingles(row[1]) for row in rows}
    group = {key: key for key in sets}

    def root(key):
        return key if group[key] == key else root(group[key])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark, odd_documents, odd_rows):
    found = near_duplicates.near_duplicate_groups(odd_documents, Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_pairs(odd_rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_regions_are_split_without_losing_links(spark, monkeypatch):
    words = [f"w{n}" for n in range(200)]
    rows = [(n, " ".join([*words[:n], f"new{n}", *words[n + 1 :]])) for n in range(120)]
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(documents, Workspace(spark, "test"))
    assert [r.doc_id for r in found.where("kept").collect()] == [0]


def test_thousands_of_edited_copies_join_the_original_that_alone_they_resemble(spark):
    draw = np.random.default_rng(3)
    words = np.array([f"w{n}" for n in range(400)], object)
    rows = [(5000, " ".join(words))]
    for n in range(3000):
        # Eight to ten words apart from each other change, so 0.77 to 0.82 of the shingles are still those of the original.
        copy, places = words.copy(), 5 * draw.choice(79, draw.integers(8, 11), replace=False) + 4
        copy[places] = [f"n{n}x{place}" for place in places]
        rows.append((n, " ".join(copy)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(documents, Workspace(spark, "test"))
    assert [r.doc_id for r in found.where("kept").collect()] == [0]


def test_one_document_of_each_group_stays_with_its_columns(spark, odd_documents, odd_rows):
    documents = odd_documents.withColumn("_row", F.lit(1)).withColumn("kept", F.lit("x"))
    left = near_duplicates.keep_one_of_each_group(documents, Workspace(spark, "test"))
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {group for _, group in groups_by_pairs(odd_rows).values()}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    roots = component_roots(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"), "roots")
    expected = {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 130)}
    assert {r.node: r.root for r in roots.collect()} == expected


def without_repeats(rows):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = words_of(text)
        covered = set()
        for start in range(len(words) - 12):
            if first.setdefault(tuple(words[start : start + 13]), doc_id) < doc_id:
                covered.update(range(start, start + 13))
        expected[doc_id] = (len(words), len(covered), " ".join(w for n, w in enumerate(words) if n not in covered))
    return expected


def test_repeated_passages_equal_a_scan_in_order(spark, odd_documents, odd_rows):
    found = repeated_passages.remove_repeated_passages(odd_documents, Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == without_repeats(odd_rows)


def test_frequent_words_and_passages_are_split_without_losing_repeats(spark):
    draw = np.random.default_rng(4)
    passage = " ".join(f"p{n}" for n in range(20))
    rows = []
    for doc_id in range(400):
        # Half of all words are "the", so groups need prefixes of several words.
        words = [f"w{n}" if n < 6 else "the" for n in draw.integers(0, 12, draw.integers(0, 60))]
        rows.append((doc_id, " ".join(words) + (f" {passage}" if doc_id % 3 else "")))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    frequent = repeated_passages.frequent_prefixes(frame, 600)
    assert [len(frequent[length]) > 0 for length in repeated_passages.LENGTHS] == [True] * 5
    found = repeated_passages.remove_repeated_passages(frame, Workspace(spark, "test"), group=600).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == without_repeats(rows)


def measured(text):
    words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 200 else {w: 2 for w in set(windows)}
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_counts(spark, odd_documents, odd_rows):
    ledger = quality_rules.quality_ledger(odd_documents).collect()
    assert {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES[:5]) for r in ledger} == {r[0]: measured(r[1]) for r in odd_rows}
    for row in ledger:
        assert (row.failures & 1 > 0) == (row.n_words < 20)
        assert (row.failures & 2 > 0) == (100 * row.n_repeat_words > 30 * row.n_words)


def test_policies_and_ablation_read_the_same_ledger(spark, odd_documents):
    ledger = quality_rules.quality_ledger(odd_documents)
    failures = [r.failures & 3 for r in ledger.collect()]
    costs = {r.rule: (r.rejected, r.rejected_alone) for r in quality_rules.policy_ablation(ledger, "length-and-repeats-1").collect()}
    assert costs == {
        "few_words": (sum(f & 1 > 0 for f in failures), failures.count(1)),
        "repeated_passages": (sum(f & 2 > 0 for f in failures), failures.count(2)),
    }
    assert ledger.where(quality_rules.passes("length-and-repeats-1")).count() == failures.count(0)


def test_next_row_wraps_around_and_edits_follow_it(spark, odd_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(fingerprints, "read_table", lambda *_: odd_documents)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, "").collect()}
    rows = sorted(((r[0], r[1] or "") for r in odd_rows), reverse=True)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id].fingerprint == found[doc_id].edited_fingerprint) or edited != text
        assert 0 <= found[doc_id].near_edited <= 1


def test_next_row_is_the_same_for_any_number_of_ranges(spark):
    rows = spark.range(0, 3000, 3).select("id", F.col("id").cast("string").alias("_1"), F.lit(1).alias("_place")).repartition(5)
    want = {n: str(n - 3 if n else 2997) for n in range(0, 3000, 3)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 7, 300):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = fingerprints.with_next_row(rows, "id", {"following": "_1"})
            assert found.columns == ["id", "_1", "_place", "following"]
            assert {r.id: r.following for r in found.collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert fingerprints.add_sketch(rows, "_1", "sketch").where("size(sketch) = 1").count() == 1000


def test_sketches_estimate_containment_of_unequal_texts(spark):
    words = [f"w{n}" for n in range(8000)]
    row = [(" ".join(words), " ".join(words[:2000]), " ".join(words[4000:] + [f"v{n}" for n in range(4000)]))]
    sketched = spark.createDataFrame(row, "whole string, part string, other string")
    for name in ("whole", "part", "other"):
        sketched = fingerprints.add_sketch(sketched, name, f"{name}_sketch")
    part, other = sketched.select(
        fingerprints.containment("part_sketch", "whole_sketch"), fingerprints.resemblance("whole_sketch", "other_sketch")
    ).first()
    assert part > 0.98
    assert abs(other - 1 / 3) < 0.06


def test_empty_tables_give_empty_results(spark, no_documents):
    space = Workspace(spark, "test")
    assert near_duplicates.near_duplicate_groups(no_documents, space).count() == 0
    assert repeated_passages.remove_repeated_passages(no_documents, Workspace(spark, "test")).count() == 0
    assert quality_rules.quality_ledger(no_documents).count() == 0
    assert fingerprints.with_next_row(no_documents, "doc_id", {"next": "text"}).count() == 0
