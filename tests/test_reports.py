"""Reports and whole jobs on a few invented articles whose scores are worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from tonemeter.operators import models
from tonemeter.plans import reports, store, tone, valence


@pytest.fixture(scope="module")
def corpus() -> str:
    """Made-up articles: word weights good +2, bad -2, awful -3; topics 'harvest' and 'tax'."""
    folder = tempfile.mkdtemp(prefix="corpus-")

    def table(name: str, columns: str, rows: list[tuple]) -> None:
        frame = pd.DataFrame(rows, columns=columns.split())
        for column in frame.columns.intersection(["value", "stage_no", "position"]):
            frame[column] = frame[column].astype("int32")
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")

    day = pd.Timestamp("2024-05-01", tz="UTC")
    table("articles", "doc_id source country lang date fetched_at text", [
        (1, "a", "Chad", "en", day.date(), day, "Good harvest. The weather was fine. A bad harvest of harvests."),
        (2, "a", "Chad", "en", day.date(), day, "Awful harvest!"),
        (3, "b", "Peru", "en", day.date(), day, "Harvest time. No score here."),
        (3, "b", "Peru", "en", day.date(), day + pd.Timedelta("1h"), "Intro line. Then a good good harvest. And a not good harvest."),
    ])
    table("bias_articles", "doc_id bias outlet text", [
        (1, "left", "a", "Good harvest. Bad tax."), (2, " LEFT ", "a", "Awful harvest."),
        (3, "right", "b", "Good tax."), (4, "odd", "b", "Good harvest."), (5, "centre", "c", "Nothing here."),
    ])
    table("stopwords", "language word", [("en", "the"), ("en", "a")])
    table("valence_lexicon", "word value", [("good", 2), ("bad", -2), ("awful", -3)])
    table("polarity_lexicon", "word sentiment", [("good", "positive"), ("bad", "negative"), ("awful", "negative")])
    table("category_dictionary", "category pattern", [
        ("positive", "good"), ("negative", "bad"), ("negative", "awful"), ("neg_positive", "not good"),
    ])
    table("rewrite_rules", "rule_id stage stage_no position guard pattern replacement", [(1, "space", 1, 1, "[.!]", r"([.!])", " $1")])
    table("topic_keywords", "topic keyword match_kind", [
        (topic, keyword, kind) for topic, keyword in (("migration", "harvest"), ("tax", "tax")) for kind in ("substring", "prefix")
    ])
    return folder


def test_scorers_side_by_side_per_topic_and_label(spark, corpus):
    report = {(r.topic, r.bias): r for r in reports.scorer_report_by_bias_and_topic(spark, corpus).collect()}
    assert set(report) == {(topic, bias) for topic in ("migration", "tax") for bias in ("left", "right", "centre")}
    left = report["migration", "left"]
    assert (left.n_valence, left.mean_valence, left.std_error_valence) == (2, -0.5, 2.5)
    assert (left.n_polarity, left.mean_polarity) == (2, 0.0)
    assert (left.n_tone, left.mean_tone, left.std_error_tone) == (2, 0.0, 1.0)
    right = report["tax", "right"]
    assert (right.n_tone, right.mean_tone, right.std_error_tone) == (1, 1.0, None)
    assert (report["tax", "centre"].n_valence, report["tax", "centre"].mean_valence) == (0, None)


def test_example_sentences_are_ranked_on_both_sides(spark, corpus):
    found = {(r.country, r.side, r.rank): (r.doc_id, r.sentence_sentiment, r.sentence) for r in reports.topic_example_sentences(spark, corpus, k=1).collect()}
    assert found == {
        ("Chad", "positive", 1): (1, 2, "Good harvest."),
        ("Chad", "negative", 1): (2, -3, "Awful harvest!"),
        ("Peru", "positive", 1): (3, 4, "Then a good good harvest."),
    }


def test_topic_sentences_are_renumbered_after_the_filter(spark, corpus):
    found = sorted((r.doc_id, r.sentence_number, r.sentence) for r in tone.topic_sentences_prefix(spark, corpus).collect())
    assert [row[:2] for row in found] == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)]
    assert found[1][2].startswith("a bad harvest")


def test_category_matrix_and_group_tone(spark, corpus):
    matrix = {(r.doc_id, r.sentence_number): (r.positive, r.negative, r.neg_positive, r.neg_negative) for r in tone.category_matrix(spark, corpus).collect()}
    assert matrix == {(1, 1): (1, 0, 0, 0), (1, 2): (0, 1, 0, 0), (2, 1): (0, 1, 0, 0), (3, 1): (2, 0, 0, 0), (3, 2): (0, 0, 1, 0)}
    report = {r.country: r for r in tone.tone_by_group(spark, corpus).collect()}
    assert (report["Chad"].mean_tone, report["Chad"].n_documents, report["Chad"].std_error) == (-0.5, 2, 0.5)
    assert (report["Peru"].mean_tone, report["Peru"].n_with_tone, report["Peru"].total_documents) == (1.0, 1, 3)
    means = {r.country: (r.mean_tone, r.n_documents) for r in tone.group_mean_tone(spark, corpus).collect()}
    assert means == {"Chad": (-0.5, 2), "Peru": (1.0, 1)}
    totals = {r.country: (r.positive, r.negative, r.neg_positive, r.negated_share) for r in tone.category_totals_by_group(spark, corpus).collect()}
    assert totals == {"Chad": (1, 2, 0, 0.0), "Peru": (2, 0, 1, 1 / 3)}


def test_labels_compared_by_each_scorer(spark, corpus):
    assert [(r.term, r.estimate, r.n_obs) for r in tone.tone_by_bias(spark, corpus).collect()] == [("(Intercept)", 1.0, 2), ("left_bias", -1.0, 2)]
    by_valence, by_polarity = valence.valence_by_bias(spark, corpus).first(), valence.polarity_by_bias(spark, corpus).first()
    assert (by_valence.intercept, by_valence.slope, by_valence.n0, by_valence.n1) == (2.0, -2.0, 1, 1)
    assert (by_polarity.intercept, by_polarity.slope) == (1.0, -1.0)
    summary = {r.bias: (r.n_documents, r.mean_tone) for r in tone.bias_tone_summary(spark, corpus).collect()}
    assert summary == {"left": (1, 0.0), " LEFT ": (1, -1.0), "right": (1, 1.0), "odd": (1, 1.0), "centre": (1, None)}


def test_document_scores_are_written(spark, corpus, out_root):
    for job in (valence.valence_document_scores_job, valence.polarity_document_scores_job, tone.tone_document_scores_job):
        written = job(spark, corpus, out_root)
        assert written.inputFiles() and all(out_root in file for file in written.inputFiles())
        assert {r.doc_id for r in written.collect()} == {1, 2, 3}


def test_analysis_by_a_chosen_group(spark, corpus, out_root):
    report = reports.topic_analysis_by_group(spark, corpus, group="country", root=out_root)
    found = {(r.topic, r.scorer, r.group_value): r for r in report.collect()}
    assert {key[:2] for key in found} == {("migration", scorer) for scorer in ("valence", "polarity", "tone")}
    assert (found["migration", "valence", "Chad"].mean_score, found["migration", "valence", "Chad"].difference) == (-1.5, 0.0)
    peru = found["migration", "valence", "Peru"]
    assert (peru.n_documents, peru.mean_score, peru.std_error, peru.difference) == (1, 3.0, None, 4.5)
    scores = valence.valence_document_scores(spark, corpus)
    fit = {r.term: r.p_value for r in models.group_regression(scores, "article_sentiment", "country").collect()}
    assert peru.p_value == pytest.approx(fit["Peru"])
    alone = reports.topic_analysis_by_group(spark, corpus, ["migration"], "country", out_root).collect()
    assert sorted(map(str, alone)) == sorted(map(str, report.collect()))


def test_analysis_scores_each_article_once(spark, corpus, out_root, monkeypatch):
    plans, write = [], store.write_table

    def watched(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args, **kwargs)

    monkeypatch.setattr(store, "write_table", watched)
    reports.topic_analysis_by_group(spark, corpus, group="country", root=out_root)
    assert sum(plan.count("posexplode(regexp_extract_all(clean_sentence") for plan in plans) == 1


def test_topics_are_prepared_side_by_side(spark, corpus, out_root):
    first = tone.prepare_corpus(spark, corpus, out_root)
    before = first.count()
    assert tone.prepare_corpus(spark, corpus, out_root, topic="tax").count() == 0
    assert tone.saved_prepared(spark, corpus, out_root).count() == before == 5
