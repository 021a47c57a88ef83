"""Ranked search, source audit and packing against plain Python versions, through the functions that read tables."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tonemeter.llm import packing, ranked_search, source_divergence
from tonemeter.llm.byte_tokens import ByteTokens
from tonemeter.llm.shared import Workspace
from tonemeter.llm.words import blocks

SEARCH_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
AUDIT_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(pattern, text):
    return pattern.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def folder(spark, odd_rows, tmp_path_factory):
    """``documents`` with odd rows, a repeated row and a column of another meaning, and queries made of their words."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(*row, "x") for row in [*odd_rows, odd_rows[3], (1, "Straße ABC-abc 12abc, the averyveryverylongterm averyveryverylongterm2", None, None, None)]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{root}/documents.parquet")
    items = [(1, odd_rows[1][1]), (2, "ka LO mi, ka"), (3, None), (4, ""), (5, "nothing99 like this"), (2, "abc tu"), (6, odd_rows[-2][1]), (7, odd_rows[40][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def best_by_scan(rows, items):
    counts = [(row[0], Counter(terms(SEARCH_TERM, row[1]))) for row in rows]
    some = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(SEARCH_TERM, text))
    result = []
    for item, words in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:50])]
    return sorted(result)


@pytest.mark.parametrize("entries, first_read", [(2_000_000, 256), (50, 1)])
def test_best_documents_equal_a_full_scan(spark, folder, monkeypatch, entries, first_read):
    monkeypatch.setattr(ranked_search, "ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = ranked_search.benchmark_matches(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == best_by_scan(rows, items)


def test_reading_stops_early_and_keeps_ties():
    draw = np.random.default_rng(5)
    for _ in range(50):
        lists, full = [], np.zeros(400, np.int64)
        for _ in range(6):
            documents = draw.permutation(400)[: draw.integers(1, 400)]
            impacts = np.sort(draw.integers(0, 9, len(documents)))[::-1].astype(np.int64)
            full[documents] += impacts
            lists.append((documents, impacts))
        found, scores = ranked_search.best_documents(lists, 400, 10, 0)
        assert (full[found] == scores).all()
        last = np.sort(full)[-10]
        assert set(np.flatnonzero((full >= last) & (full > 0))) <= set(found.tolist())


def audit_by_counting(rows, least):
    groups, holding, use = set(), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        key, found = (lang or "", source or ""), terms(AUDIT_TERM, text)
        groups.add(key)
        use[key].update(found)
        holding[key[0]].update(set(found))
    result = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)
        shares = {}
        for name in [*sources, None]:
            count = Counter()
            for source in sources if name is None else [name]:
                count.update(use[lang, source])
            total = sum(count[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in sources:
            pairs = [(-sum(abs(shares[source][t] - shares[s][t]) for t in kept), s.encode()) for s in sources if s != source]
            own = [(shares[None][t] - shares[source][t], t.encode()) for t in kept if use[lang, source][t] and shares[source][t] > shares[None][t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(own)[:50])):
                result += [(lang, source, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(values)]
    return sorted(result)


@pytest.mark.parametrize("sizes", [{}, {"TILE_SOURCES": 2, "TILE_TERMS": 7, "MERGE": 40, "KEEP": 60}])
def test_source_audit_equals_plain_counts(spark, folder, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(source_divergence, name, size)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [tuple(r) for r in documents.select("text", "lang", "source").collect()]
    found = source_divergence.source_divergence(documents, Workspace(spark, "test"), least_documents=3)
    assert sorted(tuple(r) for r in found.collect()) == audit_by_counting(rows, 3)
    registered = source_divergence.document_sources(spark, folder)
    assert registered.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in registered.collect()) == audit_by_counting(rows, 30)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_whole_texts(tokenizer_file):
    import pyarrow as pa
    from tokenizers import Tokenizer

    draw = random.Random(2)
    signs = [" ", "  ", "\n", "\t", " ", " ", "a", "é", "Zo", "'s", "'", "12", "_", "!", "<|endoftext|>", "漢字", "\x00", "\x1c", "\x85", "🙂"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 12))) for _ in range(3000)] + ["", "x" * 5000, " "]
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = ByteTokens(file.read())
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    for first, data, rows in blocks(pa.array(texts)):
        ids, bounds = encoder.encode(data, rows)
        for n in range(len(rows) - 1):
            assert ids[bounds[n] : bounds[n + 1]].tolist() == whole.encode(texts[first + n], add_special_tokens=False).ids, repr(texts[first + n])


def test_new_words_reach_the_tokenizer_many_at_a_time(tokenizer_file):
    import pyarrow as pa

    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = ByteTokens(file.read())
    whole, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{n}é" if n % 3 else f"Wort{n}." for n in range(3000))
    ((_, data, rows),) = blocks(pa.array([text]))
    ids, _ = encoder.encode(data, rows)
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(given) < 100


def test_sequences_hold_every_token_once_without_gaps(spark, folder, tokenizer_file):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = packing.document_sequences(spark, folder)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows, expected = found.collect(), []
    for doc_id, text in documents:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        bounds = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        expected += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 2048 + 1


def test_the_fullest_sequence_closes_first_and_few_stay_open():
    draw = random.Random(4)
    sequences, closed, lengths = packing.OpenSequences(100, 8), [], [draw.randint(1, 60) for _ in range(5000)]
    for n, length in enumerate(lengths):
        fullest = min((space for space, held in enumerate(sequences.by_space) if held), default=None)
        fits = any(held for held in sequences.by_space[length:])
        before = sequences.count
        now = sequences.put(n, length)
        assert sequences.count <= 8
        if before == 8 and not fits:
            assert sum(lengths[piece] for piece, _ in now[0][1]) == 100 - fullest
        closed += now
    pieces = [piece for _, held in closed + sequences.rest() for piece, _ in held]
    assert sorted(pieces) == list(range(5000))
    assert len(closed) + 8 <= 1.03 * sum(lengths) / 100 + 8


def test_empty_tables_give_empty_results(spark, no_documents, tokenizer_file):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    space = Workspace(spark, "test")
    assert ranked_search.ranked_search(no_documents, items, space).count() == 0
    assert ranked_search.ranked_search(no_documents, items.limit(0), space).count() == 0
    assert source_divergence.source_divergence(no_documents, space).count() == 0
    assert packing.pack_documents(no_documents, tokenizer_file, space).count() == 0
