"""Rewrite rules: the shipped examples, and a brute-force rule runner as reference."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tonemeter.functions import rules as R
from tonemeter.operators import normalize as N
from tonemeter.sources.reference import Rule, ordered_rules, stages
from tonemeter.sources.tables import read_table

EXAMPLES = [
    ("contractions", "They won't go", "They will not go"),
    ("contractions", "they’ll stay", "they will stay"),
    ("contractions", "we'll go", "we will go"),
    ("punctuation_masks", "a well-run camp", "a well xrun camp"),
    ("punctuation_masks", "good bye", "goodbye"),
    ("acronyms", "the U.N. said", "the UN said"),
    ("acronyms", "the u.n. said", "the u.n. said"),
    ("abbreviations", "met Dr. Lee on Jan. 5", "met Dr Lee on Jan 5"),
    ("abbreviations", "No. 9", "number 9"),
    ("punctuation_spacing", "safe (mostly), isn't it?", "safe ( mostly ) , isn ' t it ?"),
    ("negation", "never really safe", "(never) not safe"),
    ("negation", "not good to stay", "not good to stay"),
    ("negation", "not able to help", "not able to xhelp"),
    ("false_hits", "health care costs", "health xcare costs"),
    ("false_hits", "refused to help", "refuse to xhelp"),
    ("false_hits", "played down", "play down"),
    ("false_hits", "paid 20 grand", "paid 20 xgrand"),
    ("proper_nouns", "We met Hope Smith", "We met H_ope S_mith"),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return read_table(spark, sf001, "rewrite_rules")


@pytest.mark.parametrize("stage,text,expected", EXAMPLES)
def test_stage_examples(spark, rules, stage, text, expected):
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    out = N.rewrite_stage(df, rules, stage).first().text_out
    assert " ".join(out.split()) == expected


def test_negation_guard_blocks_rule_without_guard_word(spark, rules):
    # The rule for neither/nor/none only fires when "neither" occurs.
    df = spark.createDataFrame([(1, "nor safe"), (2, "neither this nor safe")], "doc_id bigint, text string")
    got = {r.doc_id: r.text_out for r in N.rewrite_stage(df, rules, "negation").collect()}
    assert got[1] == "nor safe"
    assert got[2] == "(neither) not this (nor) not safe"


def _java_replacement(rep: str) -> str:
    return re.sub(r"\$(\d)", r"\\g<\1>", rep)


def brute_force(text: str, rule_list) -> tuple[str, list[int]]:
    """Reference runner: the rule semantics written directly in Python."""
    hits = []
    for stage in stages(rule_list):
        text = " " + re.sub(r"\s+", " ", text) + " "
        for r in stage:
            if r.guard is not None and r.guard.lower() not in text.lower():
                continue
            new = re.sub(r.pattern, _java_replacement(r.replacement), text)
            if new != text:
                hits.append(r.rule_id)
            text = new
        text = text.strip(" ")
    return text, hits


def test_rewrite_matches_brute_force_on_topic_sentences(spark, rules, sf001):
    from tonemeter.plans import tone

    rule_list = ordered_rules(rules)
    prepared = tone.prepared_sentences(spark, sf001).select("body", "body_prepped").collect()
    assert len(prepared) > 1000
    mismatches = [r for r in prepared if brute_force(r.body, rule_list)[0] != r.body_prepped]
    assert not mismatches[:5]


def test_rule_hit_counts_match_brute_force(spark, rules, sf001):
    from tonemeter.plans import tone

    rule_list = ordered_rules(rules)
    got = {r.rule_id: (r.sentences_changed, r.documents_changed) for r in tone.rule_hit_counts(spark, sf001).collect()}
    sentences = tone.topic_sentences_prefix(spark, sf001).select("doc_id", "sentence").collect()
    want = {r.rule_id: [0, set()] for r in rule_list}
    for s in sentences:
        for rid in set(brute_force(s.sentence, rule_list)[1]):
            want[rid][0] += 1
            want[rid][1].add(s.doc_id)
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    assert sum(v[0] for v in got.values()) > 0


def test_hit_tracking_does_not_change_text(spark, rules):
    rule_list = ordered_rules(rules)
    df = spark.createDataFrame([(1, "They won't help.  Refugees never fear, too good!")], "doc_id bigint, t string")
    plain = R.rewrite_frame(df, "t", "o", rule_list).first().o
    tracked = R.rewrite_hits_frame(df, "t", "o", rule_list).first().o
    assert tracked.text == plain
    assert tracked.hits


def test_empty_rule_table_only_normalizes_whitespace(spark, rules):
    df = spark.createDataFrame([(1, "  a \u00a0 b\n")], "doc_id bigint, text string")
    out = N.rewrite_corpus(df, rules.where(F.lit(False))).first().text_out
    assert out == "a b"



@pytest.mark.parametrize("pattern,strings,capital", [
    ("(?i)\\b(w)on['’]t\\b", ["won't", "won’t"], False),
    (r"\b(Dr|Mr)\.", ["Dr.", "Mr."], False),
    (r"\b([A-Z])\.([A-Z])\.", ["."], True),
    (r"(?i) not (be |been )?able to (\w+) ", ["able to "], False),
    (r"\s+-+\s+|—", ["-", "—"], False),
    (r"ab?c{0,2}", ["a"], False),
    (r"[A-Z]?x|y*", [], False),
    (r"a(?i)b", [], False),
    (r"[a&&[b]]x", [], False),
    (r"(a(b))c", [], False),
    (r"\Qa.b\E", [], False),
])
def test_strings_that_every_match_contains(pattern, strings, capital):
    assert R.needed_strings(pattern) == (strings, capital)


def test_rules_without_their_strings_are_not_run(spark):
    # Java would fail on this replacement, which names a missing group, if it were ever used.
    rule = Rule(1, "own", 1, 10, None, r"(?i)won['’]t", "$7")
    df = spark.createDataFrame([(1, "They  will stay")], "doc_id bigint, t string")
    assert R.rewrite_frame(df, "t", "o", [rule]).first().o == "They will stay"


def test_white_space_added_by_a_rule_is_collapsed_before_the_next_stage(spark):
    rules = [Rule(1, "a", 1, 10, None, "x", "\t "), Rule(2, "b", 2, 10, None, "a b", "ab")]
    df = spark.createDataFrame([(1, "axb")], "doc_id bigint, t string")
    assert R.rewrite_frame(df, "t", "o", rules).first().o == "ab"
