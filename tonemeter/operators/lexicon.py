"""Word occurrences, stop words and lexicon matches.

Lexicons and stop lists are reference tables of bounded size. Joins against
them carry no broadcast hint: Spark broadcasts a side only while its estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks the real size at run time), and otherwise plans a
sort-merge join, which is correct at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.functions import text as T

def clean_sentences(sentences: DataFrame) -> DataFrame:
    """Add ``clean_sentence``: lowercase with '!', '.' and ',' deleted."""
    return sentences.withColumn("clean_sentence", T.clean_for_words("sentence"))


def word_tokens(sentences: DataFrame, keep: list[str], text: str = "clean_sentence") -> DataFrame:
    """One row per word occurrence, ``word_position`` from 1, words as written."""
    return (
        sentences.select(*keep, F.posexplode(T.words(text)).alias("_pos", "word"))
        .withColumn("word_position", (F.col("_pos") + 1).cast("bigint"))
        .drop("_pos")
    )


def stopword_list(stopwords: DataFrame, language: str = "en") -> DataFrame:
    """Distinct stop words of one language, as stored."""
    return stopwords.where(F.col("language") == language).select("word").distinct()


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, language: str = "en") -> DataFrame:
    """Drop word occurrences equal to a stop word of ``language``."""
    return tokens.join(stopword_list(stopwords, language), "word", "left_anti")


def single_words(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows whose word holds no white space (the only ones that can match)."""
    return lexicon.where(~F.col("word").rlike(r"(?U)\s"))


def valence_matches(tokens: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """One row per (occurrence, lexicon row) with an equal word; adds ``value``."""
    lex = single_words(valence_lexicon).select("word", "value")
    return tokens.join(lex, "word")


def polarity_matches(tokens: DataFrame, polarity_lexicon: DataFrame) -> DataFrame:
    """One row per (occurrence, lexicon row); adds ``sentiment`` and ``sentiment_value``."""
    lex = single_words(polarity_lexicon).select("word", "sentiment")
    return tokens.join(lex, "word").withColumn(
        "sentiment_value", F.when(F.col("sentiment") == "positive", 1).otherwise(-1).cast("int")
    )


def valence_weights(valence_lexicon: DataFrame) -> DataFrame:
    """Per word: the summed weight of all its rows.

    An occurrence scores once per lexicon row, so summing the rows first gives
    the same sentence totals with one match per occurrence.
    """
    return single_words(valence_lexicon).groupBy("word").agg(F.sum("value").alias("value"))


def polarity_weights(polarity_lexicon: DataFrame) -> DataFrame:
    """Per word: number of 'positive' rows, 'negative' rows and the net sign."""
    lex = single_words(polarity_lexicon)
    return lex.groupBy("word").agg(
        F.count_if(F.col("sentiment") == "positive").alias("pos"),
        F.count_if(F.col("sentiment") == "negative").alias("neg"),
        F.sum(F.when(F.col("sentiment") == "positive", 1).otherwise(-1)).alias("net"),
    )


def lexicon_validation(valence_lexicon: DataFrame, polarity_lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Problems in the word lexicons, one row per (lexicon, word, issue)."""
    en_stop = stopword_list(stopwords, "en").withColumn("_stop", F.lit(True))

    def issues(lex: DataFrame, name: str, label: str) -> DataFrame:
        per_row = lex.groupBy("word", label).agg(F.count("*").alias("copies"))
        per_word = (
            per_row.groupBy("word")
            .agg(
                F.sum("copies").alias("n_rows"),
                F.max("copies").alias("max_copies"),
                F.count("*").alias("n_labels"),
                F.count_if(_bad_label(name, F.col(label))).alias("n_bad"),
            )
            .join(en_stop, "word", "left")
        )
        flags = F.array(
            F.when(F.col("max_copies") > 1, F.lit("repeated_row")),
            F.when(F.col("n_labels") > 1, F.lit("conflict")),
            F.when(F.col("word").rlike(r"(?U)\s"), F.lit("multi_word")),
            F.when(F.col("_stop").isNotNull(), F.lit("stop_word")),
            F.when(F.col("n_bad") > 0, F.lit("out_of_range" if name == "valence" else "unknown_label")),
        )
        return per_word.select(
            F.lit(name).alias("lexicon"),
            "word",
            F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("issue"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )

    return issues(valence_lexicon, "valence", "value").unionByName(
        issues(polarity_lexicon, "polarity", "sentiment")
    )


def _bad_label(name: str, c):
    if name == "valence":
        return (c < -5) | (c > 5) | (c == 0)
    return ~c.isin("positive", "negative")
