"""Sentence splitting, words and tokens on small made-up rows with odd cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tonemeter.functions import text as T


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr.alias("x")).first().x


def test_regex_split_keeps_pieces_and_drops_trailing_empty(spark):
    text = "Dr. Lee came.  Refugees waited!\nWhy?\t"
    assert one(spark, T.split_sentences_regex("t"), text) == ["Dr.", "Lee came.", "Refugees waited!", "Why?"]


def test_regex_split_no_break_space_after_terminator(spark):
    assert one(spark, T.split_sentences_regex("t"), "One. Two.") == ["One.", "Two."]


def test_regex_split_blank_and_empty_texts_give_nothing(spark):
    assert one(spark, T.split_sentences_regex("t"), "  \n") == []
    assert one(spark, T.split_sentences_regex("t"), "") == []


def test_boundary_split_with_mixed_terminators_and_closers(spark):
    text = "\t A b.\u00a0c?. d .) e ?!\u201d f.\n\n\u00c9g.' \u00e9h..\" i. 5 j.. K.\tl! m.\u2003"
    pieces = ["a b. c?.", "d .) e ?!\u201d", "f.", "\u00e9g.' \u00e9h..\"", "i.", "5 j..", "k. l!", "m."]
    assert one(spark, T.split_sentences_boundary("t"), text) == pieces


def test_boundary_split_searches_a_text_twice(spark):
    plan = spark.createDataFrame([("a",)], "t string").select(T.split_sentences_boundary("t").alias("x"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") == 2 and "translate(" not in plan


def test_boundary_split_tolerates_abbreviation_before_lowercase(spark):
    text = "Dr. lee met us.\n\"Refugees came!\" They left... then (maybe) not.  U.S. Aid arrived."
    got = one(spark, T.split_sentences_boundary("t"), text)
    assert got == [
        "dr. lee met us.",
        "\"refugees came!\"",
        "they left...",
        "then (maybe) not.",
        "u.s.",
        "aid arrived.",
    ]


def test_boundary_split_closing_bracket_and_blank(spark):
    assert one(spark, T.split_sentences_boundary("t"), "(It rained.) Then sun.  ") == ["(it rained.)", "then sun."]
    assert one(spark, T.split_sentences_boundary("t"), "   ") == []


def test_clean_and_words(spark):
    cleaned = one(spark, T.clean_for_words("t"), "Good,bad 3.5 Don’t no man's land!")
    assert cleaned == "goodbad 35 don’t no man's land"
    assert one(spark, T.words("t"), cleaned) == ["goodbad", "35", "don’t", "no", "man's", "land"]


def test_tokens_keep_symbols(spark):
    assert one(spark, T.tokens("t"), "not (never) good, H_ope isn ' t") == [
        "not", "(", "never", ")", "good", ",", "H_ope", "isn", "'", "t"
    ]


def test_count_pieces(spark):
    assert one(spark, T.count_pieces("t"), " refugees  fear (no) not crisis . ") == 6


def test_topic_predicates(spark):
    df = spark.createDataFrame([("Immigrants came",), ("REFUGEE-run camp",), ("no topic",)], "s string")
    sub = [r.s for r in df.where(T.contains_any_lower("s", ["migrant", "Refugee"])).collect()]
    pre = [r.s for r in df.where(T.starts_word_lower("s", ["migrant", "refugee"])).collect()]
    assert sub == ["Immigrants came", "REFUGEE-run camp"]
    assert pre == ["REFUGEE-run camp"]
    assert df.select(F.count_if(T.has_content("s"))).first()[0] == 3
