"""Sentences and topic filters.

Splitting is a narrow ``posexplode`` of an array built inside the JVM, so it
needs no shuffle. The prefix filter runs on the sentence array before it is
exploded: kept sentences are numbered by their position in the filtered array,
which gives gap-free numbers without a window over the article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemeter.functions import text as T
from tonemeter.operators.corpus import keep_current


def _sentence_id(doc_id: str = "doc_id", number: str = "sentence_number") -> Column:
    return F.concat_ws("_", F.col(doc_id).cast("string"), F.col(number).cast("string"))


def explode_sentences(rows: DataFrame, sentences: Column, keep: list[str]) -> DataFrame:
    """One row per array element: ``sentence_number`` (from 1), ``sentence_id``, ``sentence``."""
    return (
        rows.select(*keep, F.posexplode(sentences).alias("_pos", "sentence"))
        .withColumn("sentence_number", (F.col("_pos") + 1).cast("bigint"))
        .withColumn("sentence_id", _sentence_id())
        .drop("_pos")
    )


def sentences_regex(rows: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Split ``text`` at white space after '.', '?' or '!'; numbers count every piece."""
    return explode_sentences(rows, T.split_sentences_regex(text), keep)


def sentences_boundary(rows: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Lowercase sentences at boundaries that tolerate abbreviations before lowercase words."""
    return explode_sentences(rows, T.split_sentences_boundary(text), keep)


def substring_topic_filter(sentences: DataFrame, keywords: list[str], column: str = "sentence") -> DataFrame:
    """Keep sentences containing any keyword anywhere, ignoring case; numbers keep their gaps."""
    return sentences.where(T.contains_any_lower(column, keywords))


def prefix_topic_sentences(rows: DataFrame, keywords: list[str], keep: list[str], text: str = "text") -> DataFrame:
    """Boundary sentences in which a keyword starts a word, renumbered 1, 2, ... per article."""
    lowered = [kw.lower() for kw in keywords]
    arr = T.split_sentences_boundary(text)
    kept = F.filter(arr, lambda s: T.starts_word(s, lowered)) if lowered else F.array().cast("array<string>")
    return explode_sentences(rows, kept, keep)


def topic_sentences_of_versions(articles: DataFrame, keywords: list[str], keep: list[str]) -> DataFrame:
    """Substring-topic sentences of every delivered row, with that row's ``fetched_at``."""
    cols = list(dict.fromkeys(["doc_id", "fetched_at", *keep]))
    sentences = sentences_regex(articles.where(F.col("text").isNotNull()), cols)
    return substring_topic_filter(sentences, keywords)


def current_topic_sentences(articles: DataFrame, keywords: list[str], keep: list[str]) -> DataFrame:
    """Substring-topic sentences of current articles, numbered before the filter.

    Sentences are cut and filtered from every delivered row without a shuffle;
    only the surviving sentences travel to meet the latest-version keys.
    """
    rows = topic_sentences_of_versions(articles, keywords, keep)
    return keep_current(rows, articles).drop("fetched_at")


def current_prefix_sentences(articles: DataFrame, keywords: list[str], keep: list[str]) -> DataFrame:
    """Prefix-topic boundary sentences of current articles, renumbered after the filter."""
    cols = list(dict.fromkeys(["doc_id", "fetched_at", *keep]))
    rows = prefix_topic_sentences(articles.where(F.col("text").isNotNull()), keywords, cols)
    return keep_current(rows, articles).drop("fetched_at")


def group_size_filter(sentences: DataFrame, k: int = 0, key: str = "doc_id") -> DataFrame:
    """Keep rows of groups with more than ``k`` rows; adds ``n_topic_sentences``."""
    if k < 0:
        raise ValueError("k must be non-negative")
    out = sentences.withColumn("n_topic_sentences", F.count("*").over(Window.partitionBy(key)))
    return out if k == 0 else out.where(F.col("n_topic_sentences") > k)
