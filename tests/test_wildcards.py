"""Patterns with wildcards anywhere in a word against a comparison of every token with every pattern."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.test_dictionary import brute_longest
from tonemeter.operators import dictionary as D
from tonemeter.operators.wildcards import join_spread, wildcard_matches
from tonemeter.plans import curation, tone
from tonemeter.sources.tables import Corpus

# Invented patterns and tokens for the test.
PATTERNS = [
    ("a", "*ful"), ("a", "un*ed"), ("b", "un*ed"), ("a", "*migr*"), ("b", "?are"), ("b", "c?re"), ("a", "not *"), ("b", "not un*ed"),
    ("a", "*"), ("a", "*_x%*"), ("b", "exact"), ("b", "sta*"), ("a", "UN*ED"), ("a", "*a*b*c*"), ("b", "??"), ("a", ""), ("b", "* ful"), ("a", r"b\*s"), ("b", "unended*ed"),
]
TOKENS = [
    ["not", "united", "careful", "Undecided", ",", "uned", "ed", "un"],
    ["Immigrants", "care", "core", "bare", "are", "a_x%b", "axxb", "awful", "ful"],
    ["exact", "exactly", "start", "sta", "xaxbxc", "abc", "acb", "İstanbul", "ab", r"b\as", "not"],
    ["unended", "unendeded", "migr", "mig"], [],
]


def brute(tokens, patterns):
    found, low = set(), [t.lower() for t in tokens]
    for category, pattern in patterns:
        tests = [re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in word), re.S) for word in pattern.lower().split(" ")]
        for start in range(len(low) - len(tests) + 1):
            if pattern and all(test.fullmatch(low[start + n]) for n, test in enumerate(tests)):
                found.add((start + 1, start + len(tests), category))
    return found


def by_sentence(matches):
    found = {}
    for r in matches.collect():
        found.setdefault(r.doc_id, set()).add((r.start_token, r.end_token, r.category))
    return found


def test_wildcards_equal_a_comparison_of_all_pairs(spark):
    rows = spark.createDataFrame([(n, 1, t) for n, t in enumerate(TOKENS)], "doc_id bigint, sentence_number bigint, tokens array<string>")
    for patterns in (PATTERNS, [p for p in PATTERNS if p[1] != "*"], PATTERNS[:2], [("b", "exact"), ("b", "sta*")]):
        dictionary = spark.createDataFrame([*patterns, (None, None)], "category string, pattern string")
        want = {n: brute(t, patterns) for n, t in enumerate(TOKENS) if brute(t, patterns)}
        assert by_sentence(wildcard_matches(rows, dictionary, ["doc_id"])) == want
        known = spark.createDataFrame([p for p in patterns if p[1]], "category string, pattern string")
        assert by_sentence(D.dictionary_matches(rows, known)) == want


def test_wildcards_are_matched_without_a_nested_loop(spark):
    rows = spark.createDataFrame([(1, 1, ["united"])], "doc_id bigint, sentence_number bigint, tokens array<string>")
    found = wildcard_matches(rows, spark.createDataFrame(PATTERNS, "category string, pattern string"), ["doc_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_occurrences_of_one_token_are_shared_by_several_tasks(spark):
    rows = spark.range(3200).select(F.col("id").cast("int").alias("position"), F.lit("the").alias("token"))
    table = spark.createDataFrame([("the", "a"), ("of", "b")], "token string, category string").hint("shuffle_hash")
    # Spark would put partitions as small as these together again.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = join_spread(rows, table, "token", "position").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in found) == 3200 and max(r["count"] for r in found) < 1600


def test_own_dictionary_counts_equal_brute_force(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        patterns = [tuple(r) for r in tone.combined_dictionary(Corpus(spark, folder)).distinct().collect()]
        assert {p[1][0] for p in patterns} > {"*"}
        tests = {}
        for category, pattern in patterns:
            tests.setdefault(pattern.lower(), set()).add(category)
        from tonemeter.functions import text as T

        want = {}
        articles = curation.curated_table(spark, folder, None).select("doc_id", T.tokens("text").alias("tokens")).orderBy(F.xxhash64("doc_id")).limit(25)
        for r in articles.collect():
            kept = brute_longest(brute(r.tokens[:3000], patterns)) if len(r.tokens) <= 3000 else None
            if kept is not None:
                want[r.doc_id] = ({c: sum(1 for *_, x in kept if x == c) for c in {x for *_, x in kept}}, len(r.tokens))
        got = {}
        for r in tone.custom_dictionary_counts(spark, folder).where(F.col("doc_id").isin(list(want))).collect():
            got.setdefault(r.doc_id, ({}, r.total_tokens))[0][r.category] = r.n_matches
        assert got == {doc: value for doc, value in want.items() if value[0]}
