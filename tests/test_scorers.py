"""The side-by-side scorer table agrees with each scorer run on its own."""

from __future__ import annotations

import pytest

from tonemeter.plans import curation, tone, valence


def _by_doc(df, value):
    return {r.doc_id: r[value] for r in df.select("doc_id", value).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_comparison_matches_single_scorers(spark, which, request):
    folder = request.getfixturevalue(which)
    cmp = {r.doc_id: r for r in curation.scorer_comparison(spark, folder).collect()}
    v = _by_doc(valence.valence_document_scores(spark, folder), "article_sentiment")
    p = _by_doc(valence.polarity_document_scores(spark, folder), "article_sentiment")
    t = _by_doc(tone.tone_document_scores(spark, folder), "tone_index")
    assert set(cmp) == set(v) | set(p) | set(t)
    for doc, row in cmp.items():
        assert row.valence == pytest.approx(v.get(doc), abs=1e-12)
        assert row.polarity == pytest.approx(p.get(doc), abs=1e-12)
        assert row.tone == pytest.approx(t.get(doc), abs=1e-12)


def test_one_pass_scores_equal_separate_scorers_on_odd_rows(spark):
    from tonemeter.operators import scoring as S

    # Made-up sentences: only valence words, only polarity words, both, neither,
    # a stop word that the lexicon scores, and repeated and two-word lexicon rows.
    sentences = spark.createDataFrame(
        [
            (1, 1, "Good people, good food."),
            (1, 2, "Nothing here at all."),
            (2, 1, "The crisis was awful and bad."),
            (2, 2, "No hope, no way."),
            (3, 1, "Fine."),
            (4, 1, "Calm and calm again."),
        ],
        "doc_id bigint, sentence_number bigint, sentence string",
    )
    stopwords = spark.createDataFrame([("en", "the"), ("en", "no"), ("en", "and")], "language string, word string")
    valence = spark.createDataFrame(
        [("good", 3), ("good", 1), ("awful", -3), ("no", -1), ("hope", 2), ("calm down", 1)], "word string, value int"
    )
    polarity = spark.createDataFrame(
        [("bad", "negative"), ("fine", "positive"), ("calm", "positive"), ("calm", "negative"), ("good", "positive")],
        "word string, sentiment string",
    )
    both = {r.doc_id: (r.valence, r.polarity) for r in S.valence_and_polarity(sentences, stopwords, valence, polarity, []).collect()}
    v = {r.doc_id: r.article_sentiment for r in S.valence_scores(sentences, stopwords, valence, []).collect()}
    p = {r.doc_id: r.article_sentiment for r in S.polarity_scores(sentences, stopwords, polarity, []).collect()}
    assert set(both) == set(v) | set(p)
    for doc, (val, pol) in both.items():
        assert val == pytest.approx(v.get(doc))
        assert pol == pytest.approx(p.get(doc))
    # Worked by hand: doc 1 scores 8 (good twice, 3 + 1 each); doc 2 only 'awful' (-3) and
    # 'hope' (2), 'no' being a stop word; doc 4 has 'calm' as both labels, net 0.
    assert both[1] == (8.0, 2.0)
    assert both[2] == (pytest.approx(-0.5), -1.0)
    assert both[3] == (None, 1.0)
    assert both[4] == (None, 0.0)
