"""Current versions of articles, curation and feed quality.

The article feed repeats rows and re-delivers articles with a later
``fetched_at``. The current version of an article is its row with the latest
``fetched_at``; rows that share ``doc_id`` and ``fetched_at`` are copies.

Two ways to reach current data are offered:

* ``current_articles`` keeps whole rows. It is an aggregation by ``doc_id``
  whose partial step runs before the shuffle, so each task sends at most one
  row per article however many copies or versions it read: a group of copies
  holding a third of the feed is reduced where it is read. Callers project
  first, since the kept columns travel once.
* ``latest_versions`` plus ``keep_current`` never move article text: the
  ``(doc_id, max fetched_at)`` table is a narrow aggregation, and only the
  rows that a job derives from the text (topic sentences, say) are shuffled
  to meet it, after their copies have been collapsed, keyed by article and
  version so that no article's versions gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.functions.text import has_content

ARTICLE_COLUMNS = ["doc_id", "source", "country", "lang", "date", "fetched_at", "text"]


def current_articles(articles: DataFrame, columns: list[str] | None = None, versions: bool = False) -> DataFrame:
    """One row per ``doc_id``: its latest version, with the chosen columns.

    Rows that share ``doc_id`` and ``fetched_at`` are copies, so any of them may
    be kept. With ``versions``, ``version_count`` (distinct ``fetched_at`` values
    seen) is added. It comes from a second scan of the two narrow key columns and
    meets the kept rows on ``doc_id``, on which both sides are already partitioned.
    """
    cols = columns or ARTICLE_COLUMNS
    carried = [c for c in dict.fromkeys(["fetched_at", *cols]) if c != "doc_id"]
    latest = F.max_by(F.struct(*carried), "fetched_at").alias("_latest")
    rows = articles.groupBy("doc_id").agg(latest).select("doc_id", "_latest.*")
    if not versions:
        return rows.select(*cols)
    counts = (
        articles.select("doc_id", "fetched_at")
        .groupBy("doc_id")
        .agg(F.count_distinct("fetched_at").cast("bigint").alias("version_count"))
    )
    return rows.join(counts, "doc_id").select(*cols, "version_count")


def latest_versions(articles: DataFrame) -> DataFrame:
    """``(doc_id, latest_fetched_at)``: a narrow aggregation over two columns."""
    return articles.groupBy("doc_id").agg(F.max("fetched_at").alias("latest_fetched_at"))


def keep_current(rows: DataFrame, articles: DataFrame, dedupe: bool = True) -> DataFrame:
    """Keep rows derived from the current version of their article.

    ``rows`` must carry ``doc_id`` and ``fetched_at`` of the version they came
    from. Copies of one version produce equal rows; with ``dedupe`` they are
    collapsed first, partly inside each task before any shuffle, so a group of
    copies never reaches one task as raw rows. The distinct rows then meet the
    latest-version table in a semi join on ``(doc_id, fetched_at)``: the table
    is broadcast while small, and otherwise both sides are hash-partitioned on
    the pair, so an article re-delivered in many versions spreads over tasks
    by version instead of gathering in one.

    The rows of one version are collected as a set, which deals them out by the
    pair alone. The join finds them in place, and they are shuffled only once.
    """
    version = ["doc_id", "fetched_at"]
    latest = latest_versions(articles).withColumnRenamed("latest_fetched_at", "fetched_at")
    derived = [c for c in rows.columns if c not in version]
    if not dedupe:
        return rows.join(latest, version, "left_semi")
    if not derived:
        return rows.distinct().join(latest, version, "left_semi")
    sets = rows.groupBy(*version).agg(F.collect_set(F.struct(*derived)).alias("_rows"))
    return sets.join(latest, version, "left_semi").select(*version, F.inline("_rows"))


def articles_quality_report(articles: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per source (null included): repeats, re-fetches, missing fields, late rows.

    Two aggregations: rows per ``(source, doc_id, fetched_at)`` collapse copies
    map-side, then one more aggregation per ``(source, doc_id)`` counts
    versions; the per-source totals come from a final small aggregation.
    """
    # Midnight UTC of ``date`` plus the allowed delay, independent of the session time zone.
    deadline = F.timestamp_seconds((F.unix_date("date") + F.lit(lateness_days)).cast("bigint") * 86400)
    late = F.col("date").isNotNull() & (F.col("fetched_at") > deadline)
    per_version = articles.groupBy("source", "doc_id", "fetched_at").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(F.col("text").isNotNull() & ~has_content("text")).alias("blank_text"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(late).alias("late_rows"),
    )
    per_doc = per_version.groupBy("source", "doc_id").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        *[F.sum(c).alias(c) for c in ["null_text", "blank_text", "null_date", "null_country", "late_rows"]],
    )
    return per_doc.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_docs"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeat_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("refetched_docs"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["null_text", "blank_text", "null_date", "null_country", "late_rows"]],
    )


BIAS_LABELS = ("left", "right", "centre")


def ingest_bias_articles(bias_articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the labelled corpus: ``(accepted, quarantined)``.

    Labels are trimmed of white space and lowercased into ``bias_clean``. Rows
    with a label outside left/right/centre or without usable text are set aside
    with a reason.
    """
    clean = F.lower(F.regexp_replace(F.col("bias"), r"(?U)^\s+|\s+$", ""))
    good_label = F.coalesce(clean.isin(*BIAS_LABELS), F.lit(False))
    good_text = F.col("text").isNotNull() & has_content("text")
    df = bias_articles.withColumn("bias_clean", clean)
    accepted = df.where(good_label & good_text).select("doc_id", "bias_clean", "outlet", "text")
    quarantined = df.where(~(good_label & good_text)).withColumn(
        "reason",
        F.when(~good_label, F.lit("bad_label")).otherwise(F.lit("missing_text")),
    )
    return accepted, quarantined
