"""Curated tables: ingest, quality report, revisions and score upkeep.

Written tables live below the session's output root (``spark.checkpoint.dir``)
in a folder named after the input location, so runs over different inputs
never mix. Every write replaces its folder through Spark's commit protocol,
so a stopped job is simply run again.

Revisions and new scores are merged in place (``plans/live.py``): only the
partitions that hold a revised article are written. Each row remembers the
revision that was applied to it, so applying revisions again, or older ones
late, changes nothing. Deleted articles, and revised ones without a score, stay
in their table as rows that readers don't see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.functions import text as T
from tonemeter.operators import corpus as C
from tonemeter.operators import lexicon as L
from tonemeter.operators import scoring as S
from tonemeter.operators import segment as G
from tonemeter.plans import live, store
from tonemeter.sources.reference import topic_keywords
from tonemeter.sources.tables import Corpus, table_path, text_rows

CURATED = ["doc_id", "source", "country", "lang", "date", "fetched_at", "text"]


def articles_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the curated articles (current, usable) and the quarantine; return the curated table."""
    c = Corpus(spark, folder)
    current = C.current_articles(c.articles, versions=True)
    usable = F.col("text").isNotNull() & T.has_content("text")
    # One pass over the feed: both outputs are partitions of one written folder.
    staged = current.withColumn(
        "status",
        F.when(usable, F.lit("accepted")).when(F.col("text").isNull(), F.lit("null_text")).otherwise(F.lit("blank_text")),
    )
    path = store.table_location(spark, "articles_curation", folder, root)
    signature = store.input_signature(spark, [table_path(folder, "articles")])
    store.write_table(staged, path, partition_by=["status"], signature=signature)
    return curated_articles(spark, folder, root)


def curated_articles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The curated articles written by ``articles_ingest``."""
    path = store.table_location(spark, "articles_curation", folder, root)
    return spark.read.parquet(path).where(F.col("status") == "accepted").select(*CURATED, "version_count")


def quarantined_articles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current rows set aside by ``articles_ingest``, with the reason."""
    path = store.table_location(spark, "articles_curation", folder, root)
    return spark.read.parquet(path).where(F.col("status") != "accepted").withColumnRenamed("status", "reason")


def curated_table(spark: SparkSession, folder: str, root: str | None) -> DataFrame:
    """The curated articles, written first where they are missing or out of date."""
    path = store.table_location(spark, "articles_curation", folder, root)
    if not store.is_current(spark, path, store.input_signature(spark, [table_path(folder, "articles")])):
        articles_ingest(spark, folder, root)
    return curated_articles(spark, folder, root)


def articles_quality_report(spark: SparkSession, folder: str, lateness_days: int = 7) -> DataFrame:
    """Per outlet: repeats, re-fetches, missing fields and late deliveries of the feed."""
    return C.articles_quality_report(Corpus(spark, folder).articles, lateness_days).select(
        "source", "rows", "distinct_docs", "repeat_rows", "refetched_docs", "null_text", "blank_text",
        "null_date", "null_country", "late_rows",
    )


def bias_articles_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write accepted and quarantined labelled articles; return the accepted ones."""
    accepted, quarantined = C.ingest_bias_articles(Corpus(spark, folder).bias_articles)
    store.write_table(quarantined, store.table_location(spark, "bias_articles_quarantine", folder, root))
    return store.write_table(
        accepted, store.table_location(spark, "bias_articles_curated", folder, root), text_rows=True
    )


def lexicon_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the word lexicons: repeats, conflicts, multi-word entries, stop words."""
    c = Corpus(spark, folder)
    return L.lexicon_validation(c.valence_lexicon, c.polarity_lexicon, c.stopwords)


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Per article, the revision with the highest number (repeated deliveries collapse)."""
    best = F.max_by(F.struct("revision", "revised_at", "action", "text"), "revision")
    return revisions.groupBy("doc_id").agg(best.alias("r")).select("doc_id", "r.*")


def merge_revisions(curated: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(merged, unknown)``: curated articles with their last revision applied.

    A 'delete' removes the article; an 'update' replaces text and sets
    ``fetched_at`` to the revision time. Untouched articles get revision 0.
    ``unknown`` lists revisions of articles that are not in the curated table.

    The curated table meets the last revision per article in one left join,
    so its text is read and moved once: not at all while the revision side is
    small enough to broadcast, and once by ``doc_id`` otherwise.
    """
    last = last_revisions(revisions).withColumnRenamed("text", "new_text")
    base = curated.select(*CURATED)
    update = F.col("action") == "update"
    merged = (
        base.join(last, "doc_id", "left")
        .where(F.col("action").isNull() | (F.col("action") != "delete"))
        .select(
            "doc_id", "source", "country", "lang", "date",
            F.when(update, F.col("revised_at")).otherwise(F.col("fetched_at")).alias("fetched_at"),
            F.when(update, F.col("new_text")).otherwise(F.col("text")).alias("text"),
            F.coalesce(F.col("revision"), F.lit(0)).cast("int").alias("revision"),
        )
    )
    unknown = revisions.join(base.select("doc_id"), "doc_id", "left_anti").distinct()
    return merged, unknown


REVISED = [*CURATED, "revision"]


def revised_state(spark: SparkSession, folder: str, root: str | None, name: str, feed: str | None = None) -> tuple[str, str]:
    """State folder and signature of an article table that revisions are merged into."""
    signature = store.input_signature(spark, [table_path(folder, "articles")])
    first = lambda: curated_table(spark, folder, root).select(*CURATED, F.lit(0).alias("revision"), F.lit(False).alias("deleted"))
    base = store.table_location(spark, name, folder, root)
    return live.live_state(spark, base, feed or table_path(folder, "article_revisions"), signature, first), signature


def apply_revisions(spark: SparkSession, state: str, signature: str, revisions: DataFrame) -> int:
    """Merge revisions into the article table of ``state``; returns the number of partitions written."""
    last = last_revisions(revisions)
    table = live.read_live(spark, state)
    newer = last.join(table.select("doc_id", F.col("revision").alias("applied")), "doc_id").where("revision > applied").drop("applied")
    newer = newer.withColumnsRenamed({"text": "new_text", "revision": "new_revision"})
    # Only partitions that hold one of these articles are read for the other columns.
    update = F.col("action") == "update"
    rows = table.join(newer, "doc_id").select(
        "doc_id", "source", "country", "lang", "date",
        F.when(update, F.col("revised_at")).otherwise(F.col("fetched_at")).alias("fetched_at"),
        F.when(update, F.col("new_text")).alias("text"), F.col("new_revision").alias("revision"), (~update).alias("deleted"))
    return live.upsert(spark, state, rows, signature)


def revised_articles(spark: SparkSession, state: str) -> DataFrame:
    """The articles of ``state`` that are not deleted, with the revision applied to each."""
    return text_rows(live.read_live(spark, state).where("NOT deleted").select(*REVISED))


def article_revisions_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the revision feed into the curated articles in place; write the revisions of unknown articles."""
    revisions = Corpus(spark, folder).article_revisions
    state, signature = revised_state(spark, folder, root, "articles_revised")
    apply_revisions(spark, state, signature, revisions)
    unknown = revisions.join(live.read_live(spark, state).select("doc_id"), "doc_id", "left_anti").distinct()
    store.write_table(unknown, store.table_location(spark, "revisions_unknown_articles", folder, root))
    return revised_articles(spark, state)


def score_articles(spark: SparkSession, articles: DataFrame, folder: str, topic: str = "migration") -> DataFrame:
    """Valence document scores of an article table with one row per ``doc_id``."""
    c = Corpus(spark, folder)
    kws = topic_keywords(c.topic_keywords, topic, "substring")
    sentences = G.substring_topic_filter(
        G.sentences_regex(text_rows(articles.where(F.col("text").isNotNull())), ["doc_id", "date", "country", "source"]), kws
    )
    meta = ["date", "country", "source"]
    return S.valence_scores(sentences, c.stopwords, c.valence_lexicon, meta).select(
        "doc_id", *meta, "article_sentiment", "num_scored_sentences"
    )


SCORES = ["doc_id", "date", "country", "source", "article_sentiment", "num_scored_sentences"]


def document_scores_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rescore only revised articles and merge their scores into the score table in place.

    The score table starts with the scores of the curated articles. Articles whose last revision it doesn't
    know yet are rescored; the rows of all others are not touched.
    """
    curated = curated_table(spark, folder, root)
    signature = store.input_signature(spark, [table_path(folder, n) for n in ("articles", "stopwords", "valence_lexicon", "topic_keywords")])
    first = lambda: score_articles(spark, curated, folder).select(*SCORES, F.lit(0).alias("revision"))
    base = store.table_location(spark, "curated_valence_scores", folder, root)
    state = live.live_state(spark, base, table_path(folder, "article_revisions"), signature, first)
    applied = live.read_live(spark, state).select("doc_id", F.col("revision").alias("applied"))
    last = last_revisions(Corpus(spark, folder).article_revisions)
    newer = last.join(applied, "doc_id", "left").where("revision > coalesce(applied, 0)").drop("applied")
    newer = store.saved_step(newer, "new-revisions")
    if not newer.isEmpty():
        edited = store.saved_step(curated.join(newer.select("doc_id"), "doc_id", "left_semi"), "revised-articles")
        scores = score_articles(spark, merge_revisions(edited, newer)[0], folder)
        rows = edited.select("doc_id").join(newer.select("doc_id", "revision"), "doc_id").join(scores, "doc_id", "left")
        live.upsert(spark, state, rows.select(*SCORES, "revision"), signature)
    return live.read_live(spark, state).where("article_sentiment IS NOT NULL").select(*SCORES)


def topic_coverage(spark: SparkSession, folder: str, topic: str = "migration") -> DataFrame:
    """Per (country, lang): articles, sentences, topic sentences and articles on the topic.

    Sentences are counted in every delivered row where it is read; only the
    small count rows travel to meet the latest version of each article.
    """
    c = Corpus(spark, folder)
    kws = topic_keywords(c.topic_keywords, topic, "substring")
    arr = T.split_sentences_regex("text")
    per_version = c.articles.select(
        "doc_id", "fetched_at", "country", "lang",
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(arr)).alias("n_sent"),
        F.when(F.col("text").isNull(), F.lit(0))
        .otherwise(F.size(F.filter(arr, lambda s: T.contains_any_lower(s, kws))))
        .alias("n_topic"),
    )
    per_doc = C.keep_current(per_version, c.articles)
    return per_doc.groupBy("country", "lang").agg(
        F.count("*").cast("bigint").alias("articles"),
        F.sum("n_sent").cast("bigint").alias("sentences"),
        F.sum("n_topic").cast("bigint").alias("topic_sentences"),
        F.count_if(F.col("n_topic") > 0).cast("bigint").alias("topic_articles"),
    )


def scorer_comparison(spark: SparkSession, folder: str, topic: str = "migration") -> DataFrame:
    """Valence, polarity and tone of each article side by side.

    Valence and polarity come from one pass over the topic words; tone from
    the saved prepared sentences. The three meet on ``doc_id``.
    """
    from tonemeter.plans import tone

    c = Corpus(spark, folder)
    sentences = G.current_topic_sentences(c.articles, topic_keywords(c.topic_keywords, topic, "substring"), [])
    vp = S.valence_and_polarity(sentences, c.stopwords, c.valence_lexicon, c.polarity_lexicon, [])
    t = tone.tone_document_scores(spark, folder).select("doc_id", F.col("tone_index").alias("tone"))
    ids = vp.join(t, "doc_id", "full")
    meta = C.current_articles(c.articles, ["doc_id", "country"])
    return ids.join(meta, "doc_id", "left").select("doc_id", "country", "valence", "polarity", "tone")


def scorer_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, Pearson correlations of valence with polarity and with tone."""
    cmp = scorer_comparison(spark, folder)

    def corr(a: str, b: str, name: str, n: str):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        cnt = F.count_if(both)
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        ok = (cnt >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
        return [F.when(ok, F.corr(x, y)).alias(name), cnt.cast("bigint").alias(n)]

    return cmp.groupBy("country").agg(
        *corr("valence", "polarity", "valence_polarity", "n_vp"),
        *corr("valence", "tone", "valence_tone", "n_vt"),
    )
