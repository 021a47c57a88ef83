"""Dictionary matching and tone.

A dictionary pattern is one or more words separated by single spaces; a word
ending in ``*`` matches any token that starts with the rest. Patterns with
wildcards elsewhere are matched by ``operators/wildcards.py``. Matching every
token against every pattern would be a nested loop. Instead each pattern is
reduced to a *shape*: its number of words and, per word, either "exact" or
the length of its stem. For a shape, a token window yields one key — the
exact tokens and the stem-length prefixes of the stem positions, joined by
spaces — and the window matches a pattern of that shape exactly when the keys
are equal. So candidate keys are generated inside each row (narrow: one per
single-word shape for tokens that begin like a pattern, and one per multi-word
shape only where the token can begin such a pattern) and matched with one equi-join on ``(shape, key)``
against the small key table.

A match inside a longer match is dropped with two window aggregates over the
sentence (the longest end among spans starting earlier, and among spans with
the same start), which never pairs spans with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemeter.functions import text as T
from tonemeter.operators.wildcards import has_wildcard, wildcard_matches

CATEGORIES = ["positive", "negative", "neg_positive", "neg_negative"]
SENTENCE_KEY = ["doc_id", "sentence_number"]


def compile_dictionary(dictionary: DataFrame) -> DataFrame:
    """Distinct (category, lowercase pattern) with words, stem flag, stem and length."""
    pat = F.lower(F.col("pattern"))
    return (
        dictionary.select("category", pat.alias("pattern"))
        .distinct()
        .withColumn("n_words", F.size(F.split("pattern", " ")).cast("int"))
        .withColumn("is_stem", F.col("pattern").endswith("*"))
        .withColumn("stem", F.regexp_replace("pattern", r"\*$", ""))
    )


def _shape_of(words: Column) -> Column:
    """Shape string of a pattern word array: per word '0' (exact) or the stem length."""
    return F.array_join(
        F.transform(words, lambda w: F.when(w.endswith("*"), (F.length(w) - 1).cast("string")).otherwise(F.lit("0"))),
        ",",
    )


def dictionary_keys(dictionary: DataFrame) -> DataFrame:
    """``(shape, key, category)`` for every distinct pattern of the dictionary."""
    words = F.split(F.lower(F.col("pattern")), " ")
    return (
        dictionary.select("category", words.alias("w"))
        .select(
            "category",
            _shape_of(F.col("w")).alias("shape"),
            F.array_join(F.transform("w", lambda x: F.regexp_replace(x, r"\*$", "")), " ").alias("key"),
        )
        .distinct()
    )


def _shapes(keys: DataFrame) -> dict[str, set[str]]:
    """Each shape with the keys its first word can take (bounded by the dictionary size)."""
    rows = keys.select("shape", "key").distinct().collect()
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r.shape, set()).add(r.key.split(" ")[0])
    return out


def _stem_key(tok: Column, stem_len: int) -> Column:
    """The token itself (exact word) or its prefix of ``stem_len`` characters (stem word)."""
    if stem_len == 0:
        return tok
    return F.when(F.length(tok) >= stem_len, F.substring(tok, 1, stem_len))


def _begins_like(tok: Column, keys: set[str]) -> Column:
    """Whether the first four characters of a token are those of a key; shorter keys count as a whole."""
    starts: dict[int, set[str]] = {}
    for key in keys:
        starts.setdefault(min(len(key), 4), set()).add(key[:4])
    return reduce(or_, [F.substring(tok, 1, n).isin(sorted(known)) for n, known in sorted(starts.items())])


def _single_word_windows(toks: Column, shapes: dict[int, set[str]]) -> Column:
    """One candidate per token and single-word shape.

    Most words of a text begin like no key at all and are dropped before the others meet each shape.
    """
    placed = F.transform(toks, lambda t, i: F.struct((i + 1).alias("place"), t.alias("token")))
    likely = F.filter(placed, lambda x: _begins_like(x["token"], set().union(*shapes.values())))
    return F.flatten(F.transform(likely, lambda x: F.array(*[
        F.struct(
            F.lit(str(L)).alias("shape"), x["place"].alias("start_token"), x["place"].alias("end_token"),
            _stem_key(x["token"], L).alias("key"),
        ) for L in sorted(shapes)
    ])))


def _multi_word_windows(toks: Column, shape: list[int], firsts: set[str]) -> Column:
    """Candidates of one multi-word shape, only where the first token can start a pattern."""
    n = len(shape)
    shape_str = ",".join(str(x) for x in shape)
    m = F.size(toks)
    first_keys = F.array(*[F.lit(k) for k in sorted(firsts)])

    def first_ok(p: Column) -> Column:
        return F.coalesce(F.array_contains(first_keys, _stem_key(F.element_at(toks, p), shape[0])), F.lit(False))

    def entry(p: Column) -> Column:
        parts = [_stem_key(F.element_at(toks, p + i), L) for i, L in enumerate(shape)]
        ok = F.lit(True)
        for part in parts:
            ok = ok & part.isNotNull()
        return F.struct(
            F.lit(shape_str).alias("shape"),
            p.cast("int").alias("start_token"),
            (p + (n - 1)).cast("int").alias("end_token"),
            F.when(ok, F.concat_ws(" ", *parts)).alias("key"),
        )

    starts = F.filter(F.sequence(F.lit(1), F.greatest(m - (n - 1), F.lit(1))), first_ok)
    return F.when(m >= n, F.transform(starts, entry)).otherwise(
        F.array().cast("array<struct<shape:string,start_token:int,end_token:int,key:string>>")
    )


def dictionary_matches(token_rows: DataFrame, dictionary: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Distinct ``(doc_id, sentence_number, start_token, end_token, category)`` matches.

    ``token_rows`` holds the sentence key and an array of tokens in text order.
    Single-word patterns are matched token by token; multi-word patterns are
    tried only at positions whose token can begin one of them. ``*`` and ``?``
    elsewhere in a word stand for any number of characters and for exactly one.
    """
    wild = dictionary.where(has_wildcard("pattern"))
    keys = dictionary_keys(dictionary.where(~has_wildcard("pattern")))
    shapes = _shapes(keys)
    single = {int(sh): firsts for sh, firsts in shapes.items() if "," not in sh}
    multi = {sh: firsts for sh, firsts in shapes.items() if "," in sh}
    more = [] if wild.isEmpty() else [wildcard_matches(token_rows, wild, SENTENCE_KEY, tokens)]
    if not shapes and more:
        return more[0]
    if not shapes:
        return token_rows.sparkSession.createDataFrame(
            [], "doc_id bigint, sentence_number bigint, start_token int, end_token int, category string"
        )

    def candidates(toks: Column) -> Column:
        parts = [_single_word_windows(toks, single)] if single else []
        parts += [_multi_word_windows(toks, [int(x) for x in sh.split(",")], f) for sh, f in sorted(multi.items())]
        return F.concat(*parts)

    # The lowercased array is bound once, so each window reads it instead of rebuilding it.
    low = F.transform(F.col(tokens), lambda t: F.lower(t))
    windows = (
        token_rows.select(*SENTENCE_KEY, F.explode(T.bind(low, candidates)).alias("c"))
        .select(*SENTENCE_KEY, "c.start_token", "c.end_token", "c.shape", "c.key")
        .where(F.col("key").isNotNull())
    )
    found = windows.join(keys, ["shape", "key"]).select(*SENTENCE_KEY, "start_token", "end_token", "category")
    for m in more:
        found = found.unionByName(m)
    return found.distinct()


def longest_matches(matches: DataFrame, key: list[str] = SENTENCE_KEY) -> DataFrame:
    """Drop every match lying inside a longer match of the same sentence, any category."""
    sentence = Window.partitionBy(*key)
    earlier = sentence.orderBy("start_token").rangeBetween(Window.unboundedPreceding, -1)
    same_start = Window.partitionBy(*key, "start_token")
    return (
        matches.withColumn("_end_before", F.max("end_token").over(earlier))
        .withColumn("_end_same", F.max("end_token").over(same_start))
        .where(
            ~F.coalesce(F.col("_end_before") >= F.col("end_token"), F.lit(False))
            & ~(F.col("_end_same") > F.col("end_token"))
        )
        .drop("_end_before", "_end_same")
    )


def category_counts(kept: DataFrame) -> DataFrame:
    """Kept matches per (sentence, category)."""
    return kept.groupBy(*SENTENCE_KEY, "category").agg(F.count("*").cast("bigint").alias("n"))


def category_columns(kept: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of ``keys`` with a count column per category."""
    return kept.groupBy(*keys).agg(
        *[F.count_if(F.col("category") == c).cast("bigint").alias(c) for c in CATEGORIES]
    )


def token_sequences(prepared: DataFrame, text: str = "body_prepped") -> DataFrame:
    """Sentence key plus ``tokens``: words and single symbols in text order."""
    return prepared.select(*SENTENCE_KEY, T.tokens(text).alias("tokens"))


def sentence_counts(prepared: DataFrame, dictionary: DataFrame, keep: list[str], text: str = "body_prepped") -> DataFrame:
    """Every prepared sentence with its four category counts and ``total_words``.

    Sentences without matches keep zero counts.
    """
    kept = longest_matches(dictionary_matches(token_sequences(prepared, text), dictionary))
    counts = category_columns(kept, SENTENCE_KEY)
    return (
        prepared.select(*SENTENCE_KEY, *keep, T.count_pieces(text).alias("total_words"))
        .join(counts, SENTENCE_KEY, "left")
        .fillna(0, subset=CATEGORIES)
    )


def sentence_tone(counts: DataFrame) -> DataFrame:
    """Negation-aware proportions and their difference per sentence; null without words."""
    w = F.col("total_words")
    pos = F.when(w > 0, (F.col("positive") + F.col("neg_negative")) / w)
    neg = F.when(w > 0, (F.col("negative") + F.col("neg_positive")) / w)
    return counts.withColumn("positive_prop", pos).withColumn("negative_prop", neg).withColumn(
        "tone_index", F.col("positive_prop") - F.col("negative_prop")
    )


def document_tone(doc_counts: DataFrame) -> DataFrame:
    """Shares of positive and negative words and the balance of plain hits."""
    w = F.col("total_words")
    p, n = F.col("positive"), F.col("negative")
    return (
        doc_counts.withColumn("positive_share", F.when(w > 0, p / w))
        .withColumn("negative_share", F.when(w > 0, n / w))
        .withColumn("tone_index", F.when(p + n > 0, (p - n) / (p + n)))
    )


def document_counts(counts: DataFrame, keep: list[str]) -> DataFrame:
    """Sum the sentence counts and words per article."""
    return counts.groupBy("doc_id", *keep).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in [*CATEGORIES, "total_words"]]
    )
