"""Report tables that put scorers, topics and outlets side by side, and quotes to check them by eye."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.functions import text as T
from tonemeter.operators import aggregates as A
from tonemeter.operators import corpus as C
from tonemeter.operators import dictionary as D
from tonemeter.operators import models as M
from tonemeter.operators import scoring as S
from tonemeter.operators import segment as G
from tonemeter.plans import store, tone, valence
from tonemeter.sources.reference import all_topics
from tonemeter.sources.tables import Corpus

SCORERS = ("valence", "polarity", "tone")


def _topics_of(sentence: str, topics: dict[str, dict[str, list[str]]], kinds: tuple[str, ...]) -> Column:
    """Names of the topics that a sentence mentions by keywords of the given kinds."""
    tests = {"substring": T.contains_any_lower, "prefix": T.starts_word_lower}
    members = []
    for name, keywords in sorted(topics.items()):
        found = F.lit(False)
        for kind in kinds:
            found = found | tests[kind](sentence, keywords[kind])
        members.append(F.when(found, F.lit(name)))
    return F.filter(F.array(*members).cast("array<string>"), lambda topic: topic.isNotNull())


def scorer_report_by_bias_and_topic(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write and return, per topic and bias label, the mean article score of all three scorers.

    An article counts under every topic it mentions, scored on that topic's sentences alone. Topics and
    labels without scores keep a row. Each sentence is split, rewritten and matched once, whatever the
    number of topics; only its counts are repeated for each topic.
    """
    c = Corpus(spark, folder)
    topics = all_topics(c.topic_keywords)
    accepted = C.ingest_bias_articles(c.bias_articles)[0].select("doc_id", F.col("bias_clean").alias("bias"), "text")

    sentences = G.sentences_regex(accepted, ["doc_id", "bias"])
    mentioned = F.explode(_topics_of("sentence", topics, ("substring", "prefix"))).alias("topic")
    sentences = sentences.select("doc_id", "bias", "sentence_number", "sentence", mentioned)
    words = S.valence_and_polarity(sentences, c.stopwords, c.valence_lexicon, c.polarity_lexicon, ["bias", "topic"])

    counted = D.sentence_counts(tone.prepared_labelled(spark, folder), c.category_dictionary, ["sentence"])
    counted = counted.withColumn("topic", F.explode(_topics_of("sentence", topics, ("prefix",))))
    toned = D.document_tone(D.document_counts(counted, ["topic"])).select("doc_id", "topic", F.col("tone_index").alias("tone"))
    toned = toned.join(accepted.select("doc_id", "bias"), "doc_id")

    # One row without scores for each topic and label, so that every pair is reported.
    names = F.array(*map(F.lit, sorted(topics))).cast("array<string>")
    pairs = accepted.select("bias").distinct().select("bias", F.explode(names).alias("topic"))
    scores = words.select("topic", "bias", "valence", "polarity").unionByName(toned.select("topic", "bias", "tone"), allowMissingColumns=True)
    scores = scores.unionByName(pairs, allowMissingColumns=True)
    columns = []
    for scorer in SCORERS:
        n = F.count(scorer)
        columns += [n.alias(f"n_{scorer}"), F.avg(scorer).alias(f"mean_{scorer}"), A.std_error(scorer, n).alias(f"std_error_{scorer}")]
    report = scores.groupBy("topic", "bias").agg(*columns)
    return store.write_table(report, store.table_location(spark, "scorer_report_by_bias_and_topic", folder, root))


def topic_analysis_by_group(spark: SparkSession, folder: str, topics: list[str] | None = None, group: str = "source",
                            root: str | None = None) -> DataFrame:
    """Write and return, per topic, scorer and value of a column of ``articles``, the mean score and its difference from a baseline.

    ``topics`` defaults to all of the keyword table. The baseline is the first group value in code-point
    order; the p value belongs to the least-squares fit of the score on the group. Each topic's rewritten
    sentences are saved on their own, so another group column or set of topics uses them again.
    """
    c = Corpus(spark, folder)
    known = all_topics(c.topic_keywords)
    chosen = {name: known[name] for name in (known if topics is None else topics)}

    versions = G.sentences_regex(c.articles.where(F.col("text").isNotNull()), ["doc_id", "fetched_at"])
    mentioned = F.explode(_topics_of("sentence", chosen, ("substring", "prefix"))).alias("topic")
    sentences = versions.select("doc_id", "fetched_at", "sentence_number", "sentence", mentioned)
    # Current sentences lie by article and version; grouped by both, their words are summed in place.
    sentences = C.keep_current(sentences, c.articles)
    words = S.valence_and_polarity(sentences, c.stopwords, c.valence_lexicon, c.polarity_lexicon, ["topic", "fetched_at"])
    scores = words.select("doc_id", "topic", F.explode(F.array(
        *[F.struct(F.lit(name).alias("scorer"), F.col(name).alias("score")) for name in ("valence", "polarity")]
    )).alias("s")).select("doc_id", "topic", "s.*")
    for name in sorted(chosen):
        toned = tone.tone_of_prepared(tone.saved_prepared(spark, folder, root, name), c.category_dictionary, [])
        scores = scores.unionByName(toned.select(
            "doc_id", F.lit(name).alias("topic"), F.lit("tone").alias("scorer"), F.col("tone_index").alias("score")
        ))
    values = C.current_articles(c.articles, ["doc_id", group]).select("doc_id", F.col(group).cast("string").alias("group_value"))
    scores = scores.where(F.col("score").isNotNull()).join(values, "doc_id")

    n = F.count("score")
    stats = scores.groupBy("topic", "scorer", "group_value").agg(
        n.alias("n_documents"), F.avg("score").alias("mean_score"), A.std_error("score", n).alias("std_error"),
        F.coalesce(F.var_samp("score") * (n - 1), F.lit(0.0)).alias("squares"),
    )
    # The report reads these few rows twice; unsaved, every article would be scored twice for it.
    name = f"topic_analysis-{store.fingerprint(group, *sorted(chosen))}"
    stats = store.write_table(stats, store.table_location(spark, f"{name}-statistics", folder, root))
    fits = stats.where(F.col("group_value").isNotNull()).groupBy("topic", "scorer").agg(
        F.min(F.struct("group_value", "n_documents", "mean_score")).alias("base"),
        (F.sum("n_documents") - F.count("*")).cast("double").alias("df"), F.sum("squares").alias("rss"),
    )
    spread = F.when((F.col("df") > 0) & (F.col("rss") > 0), F.sqrt(F.col("rss") / F.col("df")))
    error = spread * F.sqrt(1 / F.col("n_documents") + 1 / F.col("base.n_documents"))
    other = F.col("group_value") != F.col("base.group_value")
    difference = F.col("mean_score") - F.col("base.mean_score")
    report = stats.join(fits, ["topic", "scorer"], "left").select(
        "topic", "scorer", "group_value", "n_documents", "mean_score", "std_error",
        F.when(other, difference).when(~other, F.lit(0.0)).alias("difference"),
        F.when(other, M.t_two_sided_p(difference / error, F.col("df"))).alias("p_value"),
    )
    return store.write_table(report, store.table_location(spark, name, folder, root))


def topic_example_sentences(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most positive and most negative topic sentences of each country, as they stand in the articles.

    Spark keeps only ``k`` rows for each country and side in every task before it shuffles them.
    """
    score = F.col("sentence_sentiment")
    sided = valence.sentence_valence(spark, folder).where(score != 0).withColumn(
        "side", F.when(score > 0, F.lit("positive")).otherwise(F.lit("negative"))
    )
    order = Window.partitionBy("country", "side").orderBy(F.abs(score).desc(), "doc_id", "sentence_number")
    return sided.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "country", "side", "rank", "doc_id", "sentence_number", "sentence_sentiment", "sentence"
    )
