"""Dictionary matching, longest-match filtering and tone against brute force."""

from __future__ import annotations

import pytest

from tonemeter.operators import dictionary as D
from tonemeter.sources.tables import read_table


def brute_matches(tokens, patterns):
    """Every (start, end, category) where a pattern matches, tested window by window."""
    out = set()
    low = [t.lower() for t in tokens]
    for cat, pat in patterns:
        words = pat.lower().split(" ")
        n = len(words)
        for p in range(len(low) - n + 1):
            ok = True
            for i, w in enumerate(words):
                t = low[p + i]
                if w.endswith("*"):
                    ok = ok and t.startswith(w[:-1])
                else:
                    ok = ok and t == w
            if ok:
                out.add((p + 1, p + n, cat))
    return out


def brute_longest(spans):
    keep = set()
    for a, b, c in spans:
        inside = any(x <= a and y >= b and (y - x) > (b - a) for x, y, _ in spans)
        if not inside:
            keep.add((a, b, c))
    return keep


@pytest.fixture(scope="module")
def dictionary(spark, sf001):
    return read_table(spark, sf001, "category_dictionary")


def test_worked_sentences(spark):
    # Invented dictionary and sentences for the test.
    dic = spark.createDataFrame(
        [("positive", "good"), ("positive", "safe*"), ("positive", "Welcom*"), ("negative", "fear*"),
         ("negative", "crisis"), ("neg_positive", "not good"), ("neg_positive", "not welcom*"),
         ("neg_negative", "not crisis"), ("positive", "good")],
        "category string, pattern string",
    )
    toks = spark.createDataFrame(
        [(1, 1, ["refugees", "found", "good", ",", "safe", "homes", "!"]),
         (2, 1, ["refugees", "are", "not", "welcome", "."]),
         (5, 1, ["refugees", "fear", "(", "no", ")", "not", "crisis", "."]),
         (6, 1, ["not", ",", "good"])],
        "doc_id bigint, sentence_number bigint, tokens array<string>",
    )
    kept = D.longest_matches(D.dictionary_matches(toks, dic))
    got = {(r.doc_id, r.start_token, r.end_token, r.category) for r in kept.collect()}
    assert got == {
        (1, 3, 3, "positive"), (1, 5, 5, "positive"),
        (2, 3, 4, "neg_positive"),
        (5, 2, 2, "negative"), (5, 6, 7, "neg_negative"),
        (6, 3, 3, "positive"),
    }


def test_matches_equal_brute_force_on_prepared_sentences(spark, sf001, dictionary):
    from tonemeter.plans import tone

    prepared = tone.prepared_sentences(spark, sf001)
    toks = D.token_sequences(prepared)
    got_all = {}
    for r in D.dictionary_matches(toks, dictionary).collect():
        got_all.setdefault((r.doc_id, r.sentence_number), set()).add((r.start_token, r.end_token, r.category))
    got_long = {}
    for r in D.longest_matches(D.dictionary_matches(toks, dictionary)).collect():
        got_long.setdefault((r.doc_id, r.sentence_number), set()).add((r.start_token, r.end_token, r.category))
    patterns = [(r.category, r.pattern) for r in dictionary.collect()]
    n = 0
    for r in toks.collect():
        key = (r.doc_id, r.sentence_number)
        want = brute_matches(r.tokens, patterns)
        assert got_all.get(key, set()) == want, key
        assert got_long.get(key, set()) == brute_longest(want), key
        n += len(want)
    assert n > 1000


def test_tone_of_worked_counts(spark):
    counts = spark.createDataFrame(
        [(1, "A", 2, 0, 0, 0, 10), (2, "B", 0, 0, 1, 0, 5), (5, "B", 0, 1, 0, 1, 6)],
        "doc_id bigint, country string, positive bigint, negative bigint, neg_positive bigint, "
        "neg_negative bigint, total_words bigint",
    )
    got = {r.doc_id: r.tone_index for r in D.document_tone(counts).collect()}
    assert got == {1: 1.0, 2: None, 5: -1.0}
    sent = {r.doc_id: r.tone_index for r in D.sentence_tone(counts).collect()}
    assert sent[2] == pytest.approx(-0.2)
    assert sent[5] == pytest.approx(0.0)


def test_article_tone_equals_brute_force(spark, sf001, dictionary):
    from tonemeter.functions import text as T
    from tonemeter.plans import tone

    prepared = tone.prepared_sentences(spark, sf001)
    got = {r.doc_id: r for r in tone.tone_of_prepared(prepared, dictionary, ["country"]).collect()}
    patterns = [(r.category, r.pattern) for r in dictionary.collect()]
    rows = prepared.select("doc_id", "body_prepped", T.tokens("body_prepped").alias("tokens")).collect()
    want = {}
    for r in rows:
        d = want.setdefault(r.doc_id, {"positive": 0, "negative": 0, "neg_positive": 0, "neg_negative": 0, "words": 0})
        for _, _, cat in brute_longest(brute_matches(r.tokens, patterns)):
            if cat in d:
                d[cat] += 1
        d["words"] += len(r.body_prepped.split())
    assert set(got) == set(want)
    for doc, d in want.items():
        g = got[doc]
        assert (g.positive, g.negative, g.neg_positive, g.neg_negative, g.total_words) == (
            d["positive"], d["negative"], d["neg_positive"], d["neg_negative"], d["words"])
        hits = d["positive"] + d["negative"]
        assert g.tone_index == (None if hits == 0 else pytest.approx((d["positive"] - d["negative"]) / hits))


def test_words_and_phrases_are_found_in_one_pass(spark):
    # Words shorter than others, and a stem longer than a token.
    patterns = [("a", "no"), ("a", "not"), ("b", "nota*"), ("a", "Élan*"), ("b", "not good"), ("a", "no* go*"), ("b", "x")]
    tokens = ["Not", "good", "no", "notable", "élans", "nor", "x", "xy", "NO", "goal", "éla"]
    rows = spark.createDataFrame([(1, 1, tokens), (1, 2, []), (2, 1, None)], "doc_id bigint, sentence_number bigint, tokens array<string>")
    found = D.dictionary_matches(rows, spark.createDataFrame(patterns, "category string, pattern string"))
    expected = {(1, 1, *span) for span in brute_matches(tokens, patterns)}
    assert {tuple(r) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "posexplode" not in plan
