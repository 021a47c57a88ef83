"""Scores with their period of validity, so that reports can be rebuilt as the corpus stood at a past moment.

Every delivered or edited text is scored once. What follows works on one narrow row for each text: at any moment
an article has the metadata of its latest delivery, and the text of its highest revision, or else of that delivery.
Both are running maxima in order of time.

An article may be delivered so often that its rows shouldn't meet in one task. Running values are therefore taken
within each day, and over the totals of the days before; only those totals meet by article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemeter.functions import text as T
from tonemeter.operators import scoring as S
from tonemeter.operators import segment as G
from tonemeter.plans import store
from tonemeter.sources.reference import topic_keywords
from tonemeter.sources.tables import Corpus

STATE = ["date", "country", "source", "article_sentiment", "num_scored_sentences"]
_TEXT_KEY = ["doc_id", "at", "revision"]


def _with_earlier_max(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``earlier_<column>``: its maximum over the article's rows of earlier moments (``at``)."""
    return _beyond(rows, {f"earlier_{name}": name for name in columns}, F.max, F.greatest, lambda c: c.asc())


def _with_next_moment(rows: DataFrame) -> DataFrame:
    """Add ``next_at``: the moment of the article's next row."""
    return _beyond(rows, {"next_at": "at"}, F.min, F.least, lambda c: c.desc())


def _beyond(rows: DataFrame, columns: dict[str, str], total, merge, order) -> DataFrame:
    """Add ``total`` of each column over all rows of the article that come before a row in ``order``."""
    rows = rows.withColumn("_day", F.date_trunc("day", "at"))
    before = lambda keys, by: Window.partitionBy(*keys).orderBy(order(F.col(by))).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("doc_id", "_day").agg(*[total(old).alias(new) for new, old in columns.items()])
    days = days.select("doc_id", "_day", *[total(new).over(before(["doc_id"], "_day")).alias(f"_{new}") for new in columns])
    same_day = {new: total(old).over(before(["doc_id", "_day"], "at")) for new, old in columns.items()}
    joined = rows.withColumns(same_day).join(days, ["doc_id", "_day"])
    return joined.withColumns({new: merge(new, f"_{new}") for new in columns}).drop("_day", *[f"_{new}" for new in columns])


def _state(delivery: Column, edit: Column) -> Column:
    """What the score table says about an article; null where it has no row."""
    score = lambda name: F.when(edit.isNull(), delivery[name]).otherwise(edit[name])
    fields = [delivery[name].alias(name) for name in STATE[:3]] + [score(name).alias(name) for name in STATE[3:]]
    return F.when(delivery["usable"] & score("article_sentiment").isNotNull(), F.struct(*fields))


def score_periods(moments: DataFrame) -> DataFrame:
    """``doc_id, valid_from, valid_to`` and the state for each longest period in which that stays the same.

    ``moments`` has one row for each article and moment ``at`` with its ``delivery`` and ``edit`` (null: none then).
    """
    known = _with_earlier_max(moments, ["delivery", "edit"])
    now = _state(F.greatest("delivery", "earlier_delivery"), F.greatest("edit", "earlier_edit"))
    states = known.select("doc_id", "at", now.alias("now"), _state(F.col("earlier_delivery"), F.col("earlier_edit")).alias("before"))
    changes = _with_next_moment(states.where(~F.col("now").eqNullSafe(F.col("before"))).select("doc_id", "at", "now"))
    return changes.where("now IS NOT NULL").select("doc_id", F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"), "now.*")


def scored_moments(c: Corpus, topic: str = "migration") -> DataFrame:
    """Each moment at which a text of an article arrived, with the score of that text.

    Copies of a delivery or a revision count once. A delivery without usable text hides the article until a
    later one; a deletion is an edit without score.
    """
    keywords = topic_keywords(c.topic_keywords, topic, "substring")
    usable = F.col("text").isNotNull() & T.has_content("text")
    delivered = c.articles.select("doc_id", F.col("fetched_at").alias("at"), F.lit(0).alias("revision"), *STATE[:3], "text", F.coalesce(usable, F.lit(False)).alias("usable"))
    edited = c.article_revisions.where("revision > 0").select("doc_id", F.col("revised_at").alias("at"), "revision", F.when(F.col("action") == "update", F.col("text")).alias("text"))
    sentences = F.filter(T.split_sentences_regex("text"), lambda s: T.contains_any_lower(s, keywords))
    texts = delivered.unionByName(edited, allowMissingColumns=True).withColumn("sentences", sentences).drop("text")
    texts = store.saved_step(texts.dropDuplicates(_TEXT_KEY), "topic-sentences-of-versions")

    rows = G.explode_sentences(texts, F.col("sentences"), _TEXT_KEY)
    scores = S.valence_scores(rows, c.stopwords, c.valence_lexicon, _TEXT_KEY[1:])
    scored = texts.drop("sentences").join(scores, _TEXT_KEY, "left")
    delivery = F.when(F.col("revision") == 0, F.struct("at", "usable", *STATE))
    edit = F.when(F.col("revision") > 0, F.struct("revision", *STATE[3:]))
    return scored.groupBy("doc_id", "at").agg(F.max(delivery).alias("delivery"), F.max(edit).alias("edit"))


def valence_score_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the topic valence of each article with its period of validity, and return it.

    A row holds from ``valid_from`` until just before ``valid_to``, which is null for rows that still hold. The
    rows that hold at a moment are the score table as ``document_scores_upsert`` would have given it then.
    """
    moments = store.saved_step(scored_moments(Corpus(spark, folder)), "scored-moments")
    periods = score_periods(moments).select("doc_id", "valid_from", "valid_to", *STATE)
    return store.write_table(periods, store.table_location(spark, "valence_score_history", folder, root))


def scores_at(history: DataFrame, moment: Column) -> DataFrame:
    """The score table as it stood at ``moment``."""
    holds = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(holds).drop("valid_from", "valid_to")
