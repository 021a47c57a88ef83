"""Counts, correlations, fits and stage effects against plain versions over the saved scores."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tonemeter.functions import rules as R
from tonemeter.plans import curation, tone, valence
from tonemeter.sources.reference import ordered_rules
from tonemeter.sources.tables import Corpus

CATEGORIES = ["positive", "negative", "neg_positive", "neg_negative"]


def same(found, want):
    return found == (None if want is None or np.isnan(want) else pytest.approx(want, abs=1e-9))


def test_category_and_document_counts_add_up_kept_matches(spark, odd_dir):
    kept = tone.longest_matches(spark, odd_dir).toPandas()
    want = kept.groupby(["doc_id", "sentence_number", "category"]).size().to_dict()
    found = tone.category_counts(spark, odd_dir).collect()
    assert want and {(r.doc_id, r.sentence_number, r.category): r.n for r in found} == want
    words = tone.word_count(spark, odd_dir).toPandas().groupby("doc_id")["total_words"].sum()
    documents = tone.document_counts(spark, odd_dir).collect()
    assert {r.doc_id for r in documents} == set(words.index)
    for r in documents:
        here = kept[kept.doc_id == r.doc_id].category
        assert [r[c] for c in CATEGORIES] == [(here == c).sum() for c in CATEGORIES] and r.total_words == words[r.doc_id]


def test_correlations_equal_those_of_the_compared_scores(spark, sf0001):
    scores = curation.scorer_comparison(spark, sf0001).toPandas()
    for r in curation.scorer_correlation(spark, sf0001).collect():
        here = scores[scores.country.isna() if r.country is None else scores.country == r.country]
        for other, value, n in (("polarity", r.valence_polarity, r.n_vp), ("tone", r.valence_tone, r.n_vt)):
            both = here[["valence", other]].astype(float).dropna()
            assert n == len(both)
            assert same(value, both.valence.corr(both[other]) if len(both) > 1 and both.std().min() > 1e-12 else None)


@pytest.mark.parametrize("scorer", ["polarity", "tone"])
def test_fits_equal_group_means(spark, sf0001, scorer):
    module, scores, score = (valence, valence.polarity_document_scores, "article_sentiment") if scorer == "polarity" else (tone, tone.tone_document_scores, "tone_index")
    rows = scores(spark, sf0001).select("country", score).toPandas().dropna()
    groups = rows.groupby("country")[score]
    terms = getattr(module, f"{scorer}_regression")(spark, sf0001).toPandas()
    first = groups.mean().sort_index().iloc[0]
    assert sorted(terms.estimate) == pytest.approx(sorted([first, *(groups.mean().sort_index().iloc[1:] - first)]), abs=1e-9)
    fit = getattr(module, f"{scorer}_model_fit")(spark, sf0001).first()
    rest = rows[score] - groups.transform("mean")
    assert fit.r_squared == pytest.approx(1 - (rest**2).sum() / ((rows[score] - rows[score].mean()) ** 2).sum())


def test_stage_effects_equal_runs_without_the_stage(spark, odd_dir):
    c = Corpus(spark, odd_dir)
    rules, prepared = ordered_rules(c.rewrite_rules), tone.saved_prepared(spark, odd_dir)
    bodies = {(r.doc_id, r.sentence_number): r.body_prepped for r in prepared.collect()}
    full = {r.doc_id: r.tone_index for r in tone.tone_document_scores(spark, odd_dir).collect()}
    found = {(r.stage_no, r.stage): r for r in tone.preparation_stage_effects(spark, odd_dir).collect()}
    assert list(found) and set(found) == {(r.stage_no, r.stage) for r in rules}
    mean = lambda tones: np.mean([t for t in tones.values() if t is not None] or [np.nan])
    for name in sorted(found)[1::3]:
        # A rule that never matches keeps the stage's treatment of white space.
        idle = [replace(r, pattern="(?!)", guard=None) if (r.stage_no, r.stage) == name else r for r in rules]
        other = R.rewrite_frame(prepared.drop("body_prepped"), "body", "body_prepped", idle)
        changed = sum(bodies[r.doc_id, r.sentence_number] != r.body_prepped for r in other.collect())
        tones = {r.doc_id: r.tone_index for r in tone.tone_of_prepared(other, c.category_dictionary, []).collect()}
        r = found[name]
        assert (r.sentences_changed, r.documents_changed) == (changed, sum(full[d] != tones[d] for d in full))
        assert (r.n_tone_full, r.n_tone_without) == tuple(sum(t is not None for t in x.values()) for x in (full, tones))
        assert same(r.mean_tone_full, mean(full)) and same(r.mean_tone_without, mean(tones))
