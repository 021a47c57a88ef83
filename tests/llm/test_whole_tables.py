"""The jobs that read tables from a folder, and the pipeline, against plain versions of all promised columns."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_word_operators import groups_by_pairs, measured, shingles, without_repeats, words_of
from tonemeter.llm import main_text, near_duplicates, pieces, private_data, quality_grades, quality_rules, repeated_passages, toxicity

ADDRESS = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")


@pytest.fixture(scope="module")
def folder(spark, odd_documents, tmp_path_factory):
    """``documents`` with odd rows, ``labels`` for some of them, and a few ``pages``."""
    root = str(tmp_path_factory.mktemp("tables"))
    odd_documents.write.parquet(f"{root}/documents.parquet")
    labels = [(n, n // 3 % 2, n // 6 % 2) for n in range(0, 120, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pages = [(1, "https://a.example/1", "<nav>menu</nav><p>Caf&eacute;  au\nlait</p><p>\U0001f600</p>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def test_page_texts_have_their_length_in_code_points(spark, folder):
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in main_text.page_texts(spark, folder).collect()}
    assert found == {1: ("https://a.example/1", "Café au lait \U0001f600", 14), 2: (None, "", 0)}


def test_quality_verdicts_follow_the_measures(spark, folder, odd_rows):
    found = {r.doc_id: r for r in quality_rules.document_quality(spark, folder).collect()}
    assert len(found) == len(odd_rows)
    for doc_id, text, *_ in odd_rows:
        r, want = found[doc_id], measured(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)


def test_classifier_columns(spark, folder, odd_rows):
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in odd_rows}
    scores = toxicity.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scores} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    grades = quality_grades.document_grades(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in grades} == held_out
    assert all(r.kept == (r.readable >= 0.5) and r.expected_grade == pytest.approx(r.readable + r.good, abs=1e-6) for r in grades)


def test_repeats_and_groups(spark, folder, odd_rows):
    want = {doc: (n, removed, hashlib.sha256(text.encode()).hexdigest()) for doc, (n, removed, text) in without_repeats(odd_rows).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.documents_without_repeats(spark, folder).collect()} == want
    groups = near_duplicates.document_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in groups} == {doc: (n, first, first == doc) for doc, (n, first) in groups_by_pairs(odd_rows).items()}


def test_texts_without_private_data_and_pieces_cover_all_rows(spark, folder, odd_rows):
    ids = sorted(row[0] for row in odd_rows)
    assert sorted(r.doc_id for r in private_data.documents_without_private_data(spark, folder).collect()) == ids
    encoded = pieces.document_pieces(spark, folder).collect()
    assert sorted(r.doc_id for r in encoded) == ids and all(r.restored for r in encoded)


def test_the_pipeline_keeps_one_good_document_of_each_group(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    good = {r.doc_id for r in quality_rules.document_quality(spark, sf0001).where("kept").collect()}
    groups = groups_by_pairs([(doc, texts[doc]) for doc in sorted(good)])
    firsts = {doc for doc, (_, first) in groups.items() if doc == first}
    model, result = pieces.load_model(), corpus_pipeline.run(spark, sf0001).collect()
    found = {r.doc_id: model.decode(np.array(r.pieces)) for r in result}
    assert found and set(found) <= firsts < good < set(texts)
    for doc, text in found.items():
        assert not set(ADDRESS.findall(texts[doc])) & set(ADDRESS.findall(text))
        assert len(words_of(text)) == pytest.approx(len(words_of(texts[doc])), rel=0.2)
    # Most texts hold nothing private and come through unchanged.
    assert sum(text == texts[doc] for doc, text in found.items()) > len(found) / 2
    assert all(shingles(text) for text in found.values())
