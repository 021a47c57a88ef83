"""Current versions of articles: right rows, and hot groups of copies reduced before any shuffle.

The rows are made up for the test: one article is delivered hundreds of times
(a hot group of copies), others arrive in several versions, and some fields are
null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tonemeter.operators.corpus import current_articles, keep_current
from tonemeter.sources.tables import ARTICLES_SCHEMA

T0 = dt.datetime(2023, 5, 1, 12, 0, 0)


def _feed():
    rows = []
    hot = (1, "northwire", "Syria", "en", dt.date(2023, 5, 1), T0, "Refugees arrived. Aid came.")
    rows += [hot] * 400
    rows.append((1, "northwire", "Syria", "en", dt.date(2023, 5, 1), T0 + dt.timedelta(days=30),
                 "Refugees arrived. Aid came late."))
    rows += [(2, None, None, None, None, T0, None)] * 3
    rows.append((3, "daily", " iraq", "fr", dt.date(2023, 1, 2), T0, "   "))
    rows.append((3, "daily", " iraq", "fr", dt.date(2023, 1, 2), T0 + dt.timedelta(hours=1), "Migrants walk."))
    rows.append((3, "daily", " iraq", "fr", dt.date(2023, 1, 2), T0 + dt.timedelta(hours=2), "Migrants ran."))
    for i in range(4, 40):
        rows.append((i, f"s{i % 5}", "Ukraine", "en", dt.date(2022, 2, i % 28 + 1), T0, f"Text {i}."))
    return rows


def _brute_current(rows):
    best, versions = {}, {}
    for r in rows:
        versions.setdefault(r[0], set()).add(r[5])
        if r[0] not in best or r[5] > best[r[0]][5]:
            best[r[0]] = r
    return sorted((*best[d], len(versions[d])) for d in best)


def test_current_articles_matches_brute_force(spark):
    rows = _feed()
    df = spark.createDataFrame(rows, ARTICLES_SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in current_articles(df, versions=True).collect())
    assert got == _brute_current(rows)


def test_current_articles_with_projection(spark):
    rows = _feed()
    df = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    got = sorted(tuple(r) for r in current_articles(df, ["doc_id", "text"]).collect())
    assert got == sorted((r[0], r[6]) for r in _brute_current(rows))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_articles_reduces_copies_before_the_shuffle(spark):
    df = spark.createDataFrame(_feed(), ARTICLES_SCHEMA)
    plan = _plan(current_articles(df))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_keep_current_collapses_copies_and_old_versions(spark):
    rows = _feed()
    df = spark.createDataFrame(rows, ARTICLES_SCHEMA).repartition(4)
    derived = df.where(F.col("text").isNotNull()).select(
        "doc_id", "fetched_at", F.explode(F.split("text", r"\. ")).alias("piece")
    )
    got = sorted(tuple(r) for r in keep_current(derived, df).select("doc_id", "piece").collect())
    latest = {}
    for r in rows:
        latest[r[0]] = max(latest.get(r[0], r[5]), r[5])
    want = sorted({
        (r[0], piece) for r in rows if r[6] is not None and r[5] == latest[r[0]] for piece in r[6].split(". ")
    })
    assert got == want


def test_keep_current_dedupes_before_meeting_the_key_table(spark):
    df = spark.createDataFrame(_feed(), ARTICLES_SCHEMA)
    derived = df.select("doc_id", "fetched_at", "text")
    plan = _plan(keep_current(derived, df))
    # The distinct runs as a partial aggregation inside each task before its exchange.
    assert plan.count("HashAggregate(keys=[doc_id") >= 2
    assert "RepartitionByExpression" not in plan and "REPARTITION_BY_COL" not in plan


def test_keep_current_spreads_versions_of_one_article(spark):
    # Without broadcasts (as when the key table is large), the semi join is keyed
    # on article and version, so many versions of one article do not meet in one task.
    df = spark.createDataFrame(_feed(), ARTICLES_SCHEMA)
    derived = df.select("doc_id", "fetched_at", "text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(keep_current(derived, df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = [line for line in plan.split("\n") if "SortMergeJoin" in line]
    assert len(join) == 1 and "LeftSemi" in join[0] and "fetched_at" in join[0]


def test_keep_current_shuffles_derived_rows_once(spark):
    # Keyed by article and version alone, so that the join finds the distinct rows in place.
    df = spark.createDataFrame(_feed(), ARTICLES_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(keep_current(df.select("doc_id", "fetched_at", "text"), df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.split("\n") if "hashpartitioning" in line]
    assert len(shuffles) == 3  # the derived rows; the latest versions by article, then by version
    assert not any("text" in line for line in shuffles)


def test_keep_current_keeps_unlike_rows_of_one_version(spark):
    old = T0 - dt.timedelta(days=1)
    feed = [(1, T0, "a", None), (1, T0, "a", None), (1, T0, None, 2), (1, T0, None, None), (1, old, "b", 3),
            (None, T0, "c", 4), (2, None, "d", 5), (3, T0, "e", 6)]
    df = spark.createDataFrame(feed, "doc_id long, fetched_at timestamp, piece string, place int")
    got = keep_current(df, df)
    assert got.columns == df.columns
    assert {tuple(r) for r in got.collect()} == {feed[0], feed[2], feed[3], feed[7]} and got.count() == 4
    keys = keep_current(df.select("doc_id", "fetched_at"), df)
    assert sorted(map(tuple, keys.collect())) == [(1, T0), (3, T0)]
