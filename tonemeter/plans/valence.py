"""Word-lexicon analyses: valence (weighted words) and polarity (positive/negative words).

Each public function takes ``(spark, folder)`` — the folder holding the input
tables — plus optional parameters, and returns a DataFrame. Functions named
``*_job`` also write their tables below the session's output root.

How the plan runs: sentences are cut and filtered on the topic from every
delivered article row without a shuffle. Only topic sentences move: copies
are collapsed (partly inside each task), and the rest meet the latest version
of each article on ``(doc_id, fetched_at)``. Word rows are summed per sentence
and per article with partial aggregation, so what crosses later shuffles is
already reduced. The lexicon and stop list are broadcast while Spark finds
them small. Only per-group rows reach the final, tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.operators import aggregates as A
from tonemeter.operators import lexicon as L
from tonemeter.operators import models as M
from tonemeter.operators import scoring as S
from tonemeter.operators import segment as G
from tonemeter.operators.corpus import current_articles, keep_current
from tonemeter.plans import store
from tonemeter.sources.reference import all_topics, topic_keywords
from tonemeter.sources.tables import Corpus

TOPIC = "migration"
LANGUAGE = "en"
META = ["date", "country", "source"]
DOC_COLUMNS = ["doc_id", "date", "country", "source"]
VALENCE_DOC = [*DOC_COLUMNS, "article_sentiment", "num_scored_sentences"]
POLARITY_DOC = [
    *DOC_COLUMNS, "article_sentiment", "total_positive_words", "total_negative_words",
    "sentiment_ratio", "num_scored_sentences",
]


def _topic_sentences(c: Corpus, topic: str, keep: list[str] = META) -> DataFrame:
    return G.current_topic_sentences(c.articles, topic_keywords(c.topic_keywords, topic, "substring"), keep)


# ---------------------------------------------------------------- sentences


def sentences_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence of every current article, numbered in text order.

    All sentences are kept, so they weigh as much as the text: the current
    article is chosen first (copies reduced inside each task) and split after.
    """
    c = Corpus(spark, folder)
    current = current_articles(c.articles, ["doc_id", "date", "country", "text"]).where(F.col("text").isNotNull())
    return G.sentences_regex(current, ["doc_id", "date", "country"]).select(
        "doc_id", "sentence_number", "sentence_id", "sentence", "date", "country"
    )


def topic_sentences_substring(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Sentences naming a topic keyword anywhere, with their original numbers."""
    return _topic_sentences(Corpus(spark, folder), topic, ["date", "country"]).select(
        "doc_id", "sentence_number", "sentence_id", "sentence", "date", "country"
    )


def clean_sentences(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Topic sentences lowercased, with '!', '.' and ',' deleted."""
    return L.clean_sentences(_topic_sentences(Corpus(spark, folder), topic, ["date", "country"])).select(
        "doc_id", "sentence_number", "sentence_id", "clean_sentence", "date", "country"
    )


def word_tokens(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """One row per word occurrence of the cleaned topic sentences."""
    s = L.clean_sentences(_topic_sentences(Corpus(spark, folder), topic, ["country"]))
    return L.word_tokens(s, ["doc_id", "sentence_number", "country"]).select(
        "doc_id", "sentence_number", "word_position", "word", "country"
    )


def remove_stopwords(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Word occurrences of topic sentences without stop words."""
    c = Corpus(spark, folder)
    words = S.topic_words(_topic_sentences(c, topic, ["country"]), c.stopwords, ["country"], language)
    return words.select("doc_id", "sentence_number", "word_position", "word", "country")


def stopword_list(spark: SparkSession, folder: str, language: str = LANGUAGE) -> DataFrame:
    """The distinct stop words of one language."""
    return L.stopword_list(Corpus(spark, folder).stopwords, language)


def group_size_filter(spark: SparkSession, folder: str, k: int = 0, topic: str = TOPIC) -> DataFrame:
    """Topic sentences of articles with more than ``k`` topic sentences."""
    s = _topic_sentences(Corpus(spark, folder), topic, [])
    return G.group_size_filter(s, k).select("doc_id", "sentence_number", "sentence", "n_topic_sentences")


# ---------------------------------------------------------------- valence


def _words(c: Corpus, topic: str, language: str, meta: list[str]) -> DataFrame:
    return S.topic_words(_topic_sentences(c, topic, meta), c.stopwords, meta, language)


def valence_matches(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Non-stop topic words with each of their lexicon weights."""
    c = Corpus(spark, folder)
    return L.valence_matches(_words(c, topic, language, []), c.valence_lexicon).select(
        "doc_id", "sentence_number", "word_position", "word", "value"
    )


def sentence_valence(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Sum of weights per topic sentence with at least one weighted word."""
    c = Corpus(spark, folder)
    sentences = _topic_sentences(c, topic, ["date", "country"])
    words = S.topic_words(sentences, c.stopwords, [], language)
    scores = S.sentence_valence_scores(words, c.valence_lexicon, [])
    return sentences.join(scores, S.SENTENCE_KEY).select(
        "doc_id", "sentence_number", "sentence_id", "sentence", "date", "country", "sentence_sentiment"
    )


def document_valence(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Mean sentence valence and number of scored sentences per article."""
    return valence_document_scores(spark, folder, topic, language).select(
        "doc_id", "article_sentiment", "num_scored_sentences"
    )


def valence_document_scores(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Valence of each current article with at least one scored topic sentence."""
    c = Corpus(spark, folder)
    sentences = _topic_sentences(c, topic, META)
    return S.valence_scores(sentences, c.stopwords, c.valence_lexicon, META, language).select(*VALENCE_DOC)


def valence_document_scores_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the valence document scores and return them read back."""
    path = store.table_location(spark, "valence_document_scores", folder, root)
    return store.write_table(valence_document_scores(spark, folder), path)


def valence_by_group(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole valence job: scores, group report, regression and fit, all written.

    Returns the group report.
    """
    docs = valence_document_scores_job(spark, folder, root)
    report = A.group_report(docs, "article_sentiment", "country")
    written = store.write_table(report, store.table_location(spark, "valence_group_report", folder, root))
    store.write_table(M.group_regression(docs, "article_sentiment", "country"),
                      store.table_location(spark, "valence_regression", folder, root))
    store.write_table(M.model_fit(docs, "article_sentiment", "country"),
                      store.table_location(spark, "valence_model_fit", folder, root))
    return written


def valence_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Article valence regressed on country."""
    return M.group_regression(valence_document_scores(spark, folder), "article_sentiment", "country")


def valence_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit summary of article valence on country."""
    return M.model_fit(valence_document_scores(spark, folder), "article_sentiment", "country")


def group_regression(spark: SparkSession, folder: str, score: str = "article_sentiment",
                     group: str = "country", baseline: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """Least squares of ``score`` on ``group`` (default: valence scores by country)."""
    df = table if table is not None else valence_document_scores(spark, folder)
    return M.group_regression(df, score, group, baseline)


def model_fit(spark: SparkSession, folder: str, score: str = "article_sentiment",
              group: str = "country", table: DataFrame | None = None) -> DataFrame:
    """Fit summary of ``score ~ group`` (default: valence scores by country)."""
    df = table if table is not None else valence_document_scores(spark, folder)
    return M.model_fit(df, score, group)


def group_mean_se(spark: SparkSession, folder: str, value: str = "article_sentiment",
                  group: str = "country", table: DataFrame | None = None) -> DataFrame:
    """Mean, standard error and count of ``value`` per ``group``."""
    df = table if table is not None else valence_document_scores(spark, folder)
    return A.group_mean_se(df, value, group).select(
        F.col(group).cast("string").alias("group_value"), "mean", "std_error", "n"
    )


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles with their valence, matching null dates and countries too."""
    c = Corpus(spark, folder)
    current = current_articles(c.articles, DOC_COLUMNS)
    scores = valence_document_scores(spark, folder).select(
        F.col("doc_id").alias("_d"), F.col("date").alias("_dt"), F.col("country").alias("_c"),
        "article_sentiment", "num_scored_sentences",
    )
    cond = (
        (current.doc_id == scores._d)
        & current.date.eqNullSafe(scores._dt)
        & current.country.eqNullSafe(scores._c)
    )
    return current.join(scores, cond, "left").select(*DOC_COLUMNS, "article_sentiment", "num_scored_sentences")


def top_valence_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per country, the words with the largest absolute summed weight."""
    c = Corpus(spark, folder)
    matches = L.valence_matches(_words(c, TOPIC, LANGUAGE, ["country"]), c.valence_lexicon)
    per_word = matches.groupBy("country", "word").agg(
        F.sum("value").cast("bigint").alias("contribution"), F.count("*").cast("bigint").alias("occurrences")
    )
    order = Window.partitionBy("country").orderBy(F.abs("contribution").desc(), F.col("word").asc())
    return (
        per_word.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("country", "rank", "word", "contribution", "occurrences")
    )


def _words_with_lang(c: Corpus) -> DataFrame:
    return _words(c, TOPIC, LANGUAGE, ["lang"])


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per article language, the share of topic words the weight lexicon knows."""
    c = Corpus(spark, folder)
    known = L.single_words(c.valence_lexicon).select("word").distinct().withColumn("_known", F.lit(1))
    words = _words_with_lang(c).join(known, "word", "left")
    return (
        words.groupBy("lang")
        .agg(F.count("*").cast("bigint").alias("n_words"), F.count("_known").cast("bigint").alias("n_matched"))
        .withColumn("coverage", F.col("n_matched") / F.col("n_words"))
    )


def unmatched_frequent_words(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The most frequent topic words that the weight lexicon does not cover."""
    c = Corpus(spark, folder)
    known = L.single_words(c.valence_lexicon).select("word").distinct()
    words = _words(c, TOPIC, LANGUAGE, []).join(known, "word", "left_anti")
    per_doc = words.groupBy("word", "doc_id").agg(F.count("*").alias("n"))
    per_word = per_doc.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count("*").cast("bigint").alias("documents")
    )
    # A global top-k: each task keeps only its best rows before the final merge,
    # and only the kept rows are numbered.
    best = per_word.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(top)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return best.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "word", "occurrences", "documents"
    )


def residual_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the valence-by-country residuals."""
    docs = valence_document_scores(spark, folder).where(F.col("country").isNotNull())
    means = docs.groupBy("country").agg(F.avg("article_sentiment").alias("_m"))
    resid = docs.join(means, "country").select(
        (F.col("article_sentiment") - F.col("_m")).alias("r")
    )
    return A.approx_quantiles(resid, "r", [round(0.1 * i, 1) for i in range(1, 10)])


def group_median_valence_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median article valence per country."""
    return A.group_approx_median(valence_document_scores(spark, folder), "article_sentiment", "country")


def valence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean topic valence per country."""
    docs = valence_document_scores(spark, folder).withColumn("month", F.trunc("date", "month"))
    return A.group_mean_se(
        docs, "article_sentiment", ["country", "month"], ("mean_sentiment", "std_error", "n_documents")
    )


def valence_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Mean topic valence per outlet, with standard errors and share of scored articles."""
    stats = A.group_mean_se(
        valence_document_scores(spark, folder), "article_sentiment", "source",
        ("mean_sentiment", "std_error", "n_documents"),
    )
    return stats.withColumn(
        "share", F.col("n_documents") / F.sum("n_documents").over(Window.partitionBy())
    )


def multi_topic_valence(spark: SparkSession, folder: str, language: str = LANGUAGE) -> DataFrame:
    """Valence per topic and country for every topic of the keyword table, in one pass."""
    from tonemeter.functions import text as T

    c = Corpus(spark, folder)
    topics = all_topics(c.topic_keywords)
    members = [
        F.when(T.contains_any_lower("sentence", kw["substring"]) | T.starts_word_lower("sentence", kw["prefix"]),
               F.lit(name))
        for name, kw in sorted(topics.items())
    ]
    rows = c.articles.where(F.col("text").isNotNull())
    sentences = G.sentences_regex(rows, ["doc_id", "fetched_at", "country"])
    tagged = sentences.select(
        "doc_id", "fetched_at", "country", "sentence_number", "sentence",
        F.explode(F.filter(F.array(*members), lambda x: x.isNotNull())).alias("topic"),
    )
    current = keep_current(tagged, c.articles).drop("fetched_at")
    # The topic acts as part of the document key: each (topic, article) is scored separately.
    docs = S.valence_scores(current, c.stopwords, c.valence_lexicon, ["country", "topic"], language)
    return A.group_mean_se(
        docs, "article_sentiment", ["topic", "country"], ("mean_sentiment", "std_error", "n_documents")
    )


# ---------------------------------------------------------------- polarity


def polarity_matches(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Non-stop topic words with each of their polarity labels and signs."""
    c = Corpus(spark, folder)
    return L.polarity_matches(_words(c, topic, language, []), c.polarity_lexicon).select(
        "doc_id", "sentence_number", "word_position", "word", "sentiment", "sentiment_value"
    )


def sentence_polarity(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Positive, negative and net counts per topic sentence with a labelled word."""
    c = Corpus(spark, folder)
    sentences = _topic_sentences(c, topic, ["country"])
    words = S.topic_words(sentences, c.stopwords, [], language)
    scores = S.sentence_polarity_scores(words, c.polarity_lexicon, [])
    return sentences.join(scores, S.SENTENCE_KEY).select(
        "doc_id", "sentence_number", "sentence_id", "country", "positive_words", "negative_words", "sentence_sentiment"
    )


def polarity_document_scores(spark: SparkSession, folder: str, topic: str = TOPIC, language: str = LANGUAGE) -> DataFrame:
    """Net polarity of each current article with at least one labelled topic word."""
    c = Corpus(spark, folder)
    sentences = _topic_sentences(c, topic, META)
    return S.polarity_scores(sentences, c.stopwords, c.polarity_lexicon, META, language).select(*POLARITY_DOC)


def document_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-article polarity summary."""
    return polarity_document_scores(spark, folder).select(
        "doc_id", "article_sentiment", "total_positive_words", "total_negative_words",
        "sentiment_ratio", "num_scored_sentences",
    )


def polarity_document_scores_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the polarity document scores and return them read back."""
    path = store.table_location(spark, "polarity_document_scores", folder, root)
    return store.write_table(polarity_document_scores(spark, folder), path)


def polarity_by_group(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole polarity job: scores, group report, regression and fit, all written."""
    docs = polarity_document_scores_job(spark, folder, root)
    report = A.group_report(docs, "article_sentiment", "country")
    written = store.write_table(report, store.table_location(spark, "polarity_group_report", folder, root))
    store.write_table(M.group_regression(docs, "article_sentiment", "country"),
                      store.table_location(spark, "polarity_regression", folder, root))
    store.write_table(M.model_fit(docs, "article_sentiment", "country"),
                      store.table_location(spark, "polarity_model_fit", folder, root))
    return written


def polarity_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Article net polarity regressed on country."""
    return M.group_regression(polarity_document_scores(spark, folder), "article_sentiment", "country")


def polarity_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit summary of article net polarity on country."""
    return M.model_fit(polarity_document_scores(spark, folder), "article_sentiment", "country")


# ---------------------------------------------------------------- labelled corpus


def _bias_sentences(c: Corpus) -> DataFrame:
    rows = c.bias_articles.where(F.col("text").isNotNull())
    return G.sentences_regex(rows, ["doc_id", "bias"])


def valence_by_bias(spark: SparkSession, folder: str, a: str = "left", b: str = "right") -> DataFrame:
    """Left against right outlets with the word-weight scorer over whole texts."""
    c = Corpus(spark, folder)
    docs = S.valence_scores(_bias_sentences(c), c.stopwords, c.valence_lexicon, ["bias"])
    return M.binary_regression(docs, "article_sentiment", "bias", a, b)


def polarity_by_bias(spark: SparkSession, folder: str, a: str = "left", b: str = "right") -> DataFrame:
    """Left against right outlets with the positive-negative word scorer over whole texts."""
    c = Corpus(spark, folder)
    docs = S.polarity_scores(_bias_sentences(c), c.stopwords, c.polarity_lexicon, ["bias"])
    return M.binary_regression(docs, "article_sentiment", "bias", a, b)
