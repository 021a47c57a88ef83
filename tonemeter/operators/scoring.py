"""Valence and polarity scores of sentences and documents.

The pipeline over a sentence table is: clean, cut words, drop stop words,
join the (broadcast) lexicon, sum per sentence, average per document. Only
sentence keys and the short metadata columns ride along with the word rows;
the sentence text does not. Both aggregations are partial inside each task
before their shuffle, so a long article or a busy outlet is reduced where its
words are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.operators import lexicon as L

SENTENCE_KEY = ["doc_id", "sentence_number"]


def topic_words(sentences: DataFrame, stopwords: DataFrame, meta: list[str], language: str = "en") -> DataFrame:
    """Non-stop words of cleaned sentences, with the sentence key and ``meta`` columns."""
    tokens = L.word_tokens(L.clean_sentences(sentences), [*SENTENCE_KEY, *meta])
    return L.remove_stopwords(tokens, stopwords, language)


def sentence_valence_scores(words: DataFrame, valence_lexicon: DataFrame, meta: list[str]) -> DataFrame:
    """Per sentence with at least one weighted word: ``sentence_sentiment`` (sum of weights)."""
    weights = L.valence_weights(valence_lexicon)
    return (
        words.join(weights, "word")
        .groupBy(*SENTENCE_KEY, *meta)
        .agg(F.sum("value").cast("bigint").alias("sentence_sentiment"))
    )


def sentence_polarity_scores(words: DataFrame, polarity_lexicon: DataFrame, meta: list[str]) -> DataFrame:
    """Per sentence with a labelled word: positive, negative and net counts."""
    weights = L.polarity_weights(polarity_lexicon)
    return (
        words.join(weights, "word")
        .groupBy(*SENTENCE_KEY, *meta)
        .agg(
            F.sum("pos").cast("bigint").alias("positive_words"),
            F.sum("neg").cast("bigint").alias("negative_words"),
            F.sum("net").cast("bigint").alias("sentence_sentiment"),
        )
    )


def document_valence(sentence_scores: DataFrame, meta: list[str]) -> DataFrame:
    """Mean sentence valence and number of scored sentences per article."""
    return sentence_scores.groupBy("doc_id", *meta).agg(
        F.avg("sentence_sentiment").alias("article_sentiment"),
        F.count("*").cast("bigint").alias("num_scored_sentences"),
    )


def document_polarity(sentence_scores: DataFrame, meta: list[str]) -> DataFrame:
    """Mean net polarity, word totals and smoothed ratio per article."""
    return (
        sentence_scores.groupBy("doc_id", *meta)
        .agg(
            F.avg("sentence_sentiment").alias("article_sentiment"),
            F.sum("positive_words").cast("bigint").alias("total_positive_words"),
            F.sum("negative_words").cast("bigint").alias("total_negative_words"),
            F.count("*").cast("bigint").alias("num_scored_sentences"),
        )
        .withColumn(
            "sentiment_ratio",
            F.col("total_positive_words") / (F.col("total_negative_words").cast("double") + F.lit(0.0001)),
        )
    )


def valence_scores(sentences: DataFrame, stopwords: DataFrame, valence_lexicon: DataFrame,
                   meta: list[str], language: str = "en") -> DataFrame:
    """Document valence of a sentence table (``doc_id, sentence_number, sentence`` + ``meta``)."""
    words = topic_words(sentences, stopwords, meta, language)
    return document_valence(sentence_valence_scores(words, valence_lexicon, meta), meta)


def polarity_scores(sentences: DataFrame, stopwords: DataFrame, polarity_lexicon: DataFrame,
                    meta: list[str], language: str = "en") -> DataFrame:
    """Document polarity of a sentence table."""
    words = topic_words(sentences, stopwords, meta, language)
    return document_polarity(sentence_polarity_scores(words, polarity_lexicon, meta), meta)


def valence_and_polarity(sentences: DataFrame, stopwords: DataFrame, valence_lexicon: DataFrame,
                         polarity_lexicon: DataFrame, meta: list[str], language: str = "en") -> DataFrame:
    """Per article: ``valence`` and ``polarity`` from one pass over the words.

    The words meet one small table holding both lexicons (a full join of the
    summed weights), so the text is split and tokenised once for both scores.
    Each score keeps its own rule: a sentence counts for a score only when one
    of its words is in that lexicon, and the article's score is the mean over
    those sentences (null when there is none).
    """
    words = topic_words(sentences, stopwords, meta, language)
    both = L.valence_weights(valence_lexicon).join(L.polarity_weights(polarity_lexicon), "word", "full")
    per_sentence = (
        words.join(both, "word")
        .groupBy(*SENTENCE_KEY, *meta)
        .agg(
            F.sum("value").alias("_valence"), F.count("value").alias("_valence_hits"),
            F.sum("net").alias("_polarity"), F.count("net").alias("_polarity_hits"),
        )
    )
    return per_sentence.groupBy("doc_id", *meta).agg(
        F.avg(F.when(F.col("_valence_hits") > 0, F.col("_valence"))).alias("valence"),
        F.avg(F.when(F.col("_polarity_hits") > 0, F.col("_polarity"))).alias("polarity"),
    )
