"""Streaming jobs end equal to their batch counterparts, in any delivery order and after restarts."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tonemeter.plans import curation, store, valence
from tonemeter.sources.tables import REVISIONS_SCHEMA
from tonemeter.streaming import articles as SA
from tonemeter.streaming import revisions as SR


def split_feed(src: str, parts: int, seed: int) -> str:
    """Write the rows of ``src`` into ``parts`` files, shuffled so versions arrive out of order."""
    table = pq.read_table(src)
    import random

    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix="feed-")
    step = (len(order) + parts - 1) // parts
    for i in range(parts):
        chunk = table.take(sorted(order[i * step:(i + 1) * step]))
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    return folder


def rows(df):
    return [tuple(r) for r in df.select(*df.columns).collect()]


def test_score_stream_equals_batch_scores_and_survives_restart(spark, sf001, out_root):
    feed = split_feed(os.path.join(sf001, "articles.parquet"), 4, seed=1)
    log = SA.run_score_stream(spark, sf001, out_root, files_per_batch=1, source=feed, name="t1")
    batches = spark.read.parquet(log).select("batch_id").distinct().count()
    assert batches == 4
    got = SA.current_scores(spark.read.parquet(log))
    want = valence.valence_document_scores(spark, sf001)
    assert_same(rows(got), rows(want.select(*got.columns)))
    # A second run finds no new files and leaves the table as it was.
    SA.run_score_stream(spark, sf001, out_root, files_per_batch=1, source=feed, name="t1")
    assert_same(rows(SA.current_scores(spark.read.parquet(log))), rows(want.select(*got.columns)))


def test_daily_valence_from_stream_equals_batch(spark, sf001, out_root):
    feed = split_feed(os.path.join(sf001, "articles.parquet"), 3, seed=2)
    log = SA.run_score_stream(spark, sf001, out_root, files_per_batch=1, source=feed, name="t2")
    got = SA.daily_country_valence(SA.current_scores(spark.read.parquet(log)))
    want = SA.daily_country_valence(valence.valence_document_scores(spark, sf001))
    assert_same(rows(got), rows(want.select(*got.columns)))


def test_revision_stream_equals_batch_merge(spark, sf001, out_root):
    feed = split_feed(os.path.join(sf001, "article_revisions.parquet"), 3, seed=3)
    state = SR.run_revision_stream(spark, sf001, out_root, files_per_batch=1, source=feed)
    got = curation.revised_articles(spark, state)
    revisions = spark.read.parquet(feed)
    merged, _ = curation.merge_revisions(curation.curated_table(spark, sf001, out_root), revisions)
    assert_same(rows(got), rows(merged.select(*got.columns)))
    want = curation.article_revisions_merge(spark, sf001, out_root)
    assert_same(rows(got), rows(want.select(*got.columns)))
    # Applying the revisions again changes nothing.
    signature = curation.revised_state(spark, sf001, out_root, "articles_revised_by_stream", feed)[1]
    assert curation.apply_revisions(spark, state, signature, revisions) == 0


def table_files(state):
    return {(path, os.stat(path).st_mtime_ns) for path in glob.glob(f"{state}/table/part=*/*.parquet")}


def test_merges_write_only_touched_partitions(spark, sf0001, out_root):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name in ("articles", "article_revisions", "stopwords", "topic_keywords", "valence_lexicon"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    for job, name in ((curation.article_revisions_merge, "articles_revised"), (curation.document_scores_upsert, "curated_valence_scores")):
        first = rows(job(spark, folder, out_root))
        state = f"{store.table_location(spark, name, folder, out_root)}/1"
        files = table_files(state)
        assert_same(rows(job(spark, folder, out_root)), first)
        assert table_files(state) == files
    articles = f"{store.table_location(spark, 'articles_revised', folder, out_root)}/1"
    files = table_files(articles)
    # A later edit of one article, made up for the test.
    one = curation.revised_articles(spark, articles).orderBy("doc_id").first()
    edit = spark.createDataFrame([(one.doc_id, one.revision + 1, one.fetched_at, "update", "New text.")], REVISIONS_SCHEMA)
    signature = store.input_signature(spark, [os.path.join(folder, "articles.parquet")])
    assert curation.apply_revisions(spark, articles, signature, edit) == 1
    assert len({os.path.dirname(path) for path, _ in table_files(articles) ^ files}) == 1
    assert curation.revised_articles(spark, articles).where(F.col("doc_id") == one.doc_id).first().text == "New text."
    # With fewer revisions in the feed, the table starts anew from the curated articles.
    pq.write_table(pq.read_table(os.path.join(sf0001, "article_revisions.parquet")).slice(0, 3), os.path.join(folder, "article_revisions.parquet"))
    merged, _ = curation.merge_revisions(curation.curated_table(spark, folder, out_root), spark.read.parquet(os.path.join(folder, "article_revisions.parquet")))
    got = curation.article_revisions_merge(spark, folder, out_root)
    assert_same(rows(got), rows(merged.select(*got.columns)))


def test_a_replaced_article_file_starts_a_new_log(spark, sf0001, out_root):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name in ("articles", "stopwords", "topic_keywords", "valence_lexicon"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    before = SA.articles_stream_scoring(spark, folder, out_root).count()
    articles = pq.read_table(os.path.join(sf0001, "articles.parquet"))
    pq.write_table(articles.slice(0, articles.num_rows // 3), os.path.join(folder, "articles.parquet"))
    got = SA.articles_stream_scoring(spark, folder, out_root)
    assert_same(rows(got), rows(valence.valence_document_scores(spark, folder).select(*got.columns)))
    assert 0 < got.count() < before
    assert_same(rows(SA.score_table_compaction(spark, folder, out_root)), rows(got))


def test_scores_upsert_equals_rescoring_merged_table(spark, sf001, out_root):
    got = curation.document_scores_upsert(spark, sf001, out_root)
    merged = curation.article_revisions_merge(spark, sf001, out_root)
    want = curation.score_articles(spark, merged, sf001)
    assert_same(rows(got), rows(want.select(*got.columns)))


def test_compacted_scores_equal_the_whole_log(spark, sf001, out_root):
    src = os.path.join(sf001, "articles.parquet")
    feed = split_feed(src, 4, seed=4)
    # Stream two files, compact, then let the other two arrive after the snapshot.
    staged = tempfile.mkdtemp(prefix="feed-")
    names = sorted(os.listdir(feed))
    for name in names[:2]:
        os.link(os.path.join(feed, name), os.path.join(staged, name))
    snapshots = os.path.join(out_root, "snapshots")
    log = SA.run_score_stream(spark, sf001, out_root, files_per_batch=1, source=staged, name="t5")
    first = SA.compact_score_log(spark, log, snapshots)
    assert first is not None and first[0] == 1
    for name in names[2:]:
        os.link(os.path.join(feed, name), os.path.join(staged, name))
    SA.run_score_stream(spark, sf001, out_root, files_per_batch=1, source=staged, name="t5")
    want = valence.valence_document_scores(spark, sf001)
    got = SA.compacted_scores(spark, log, snapshots)
    assert_same(rows(got), rows(want.select(*got.columns)))
    # A second compaction folds the rest in; the view is unchanged, and compacting again is a no-op.
    second = SA.compact_score_log(spark, log, snapshots)
    assert second[0] == 3
    assert SA.compact_score_log(spark, log, snapshots) == second
    got = SA.compacted_scores(spark, log, snapshots)
    assert_same(rows(got), rows(want.select(*got.columns)))


def test_files_count_however_old_they_are(spark, sf001, out_root):
    feed = split_feed(os.path.join(sf001, "articles.parquet"), 3, seed=6)
    staged = tempfile.mkdtemp(prefix="feed-")
    names = sorted(os.listdir(feed))
    os.link(os.path.join(feed, names[0]), os.path.join(staged, names[0]))
    SA.run_score_stream(spark, sf001, out_root, source=staged, name="old")
    month_ago = time.time() - 30 * 86400
    os.utime(os.path.join(feed, names[1]), (month_ago, month_ago))
    for name in names[1:]:
        os.link(os.path.join(feed, name), os.path.join(staged, name))
    log = SA.run_score_stream(spark, sf001, out_root, source=staged, name="old")
    got = SA.current_scores(spark.read.parquet(log))
    want = valence.valence_document_scores(spark, sf001)
    assert_same(rows(got), rows(want.select(*got.columns)))


def test_another_lexicon_starts_a_new_log(spark, sf0001, out_root):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name in ("articles", "stopwords", "topic_keywords", "valence_lexicon"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    before = SA.articles_stream_scoring(spark, folder, out_root).count()
    pq.write_table(table.slice(0, table.num_rows // 3), os.path.join(folder, "valence_lexicon.parquet"))
    got = SA.articles_stream_scoring(spark, folder, out_root)
    want = valence.valence_document_scores(spark, folder)
    assert_same(rows(got), rows(want.select(*got.columns)))
    assert got.count() < before
