"""The score history against the score table built from only the rows that had arrived by then."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tonemeter.plans import curation, history
from tonemeter.sources.tables import Corpus, table_path


def rows_of(table):
    return sorted(map(tuple, table.select("doc_id", *history.STATE).collect()), key=repr)


@pytest.mark.parametrize("share", [0.3, 0.8, 1.0])
def test_scores_at_a_moment_equal_those_of_the_rows_known_then(spark, odd_dir, sf0001, tmp_path, out_root, share):
    for number, folder in enumerate((odd_dir, sf0001)):
        c = Corpus(spark, folder)
        times = c.articles.select("fetched_at").union(c.article_revisions.select("revised_at")).toDF("at")
        moment = times.agg(F.percentile_approx("at", share, 100000)).first()[0] if share < 1 else times.agg(F.max("at")).first()[0]
        known = str(tmp_path / str(number))
        for name in ("articles", "article_revisions", "stopwords", "valence_lexicon", "topic_keywords"):
            table, at = getattr(c, name), {"articles": "fetched_at", "article_revisions": "revised_at"}.get(name)
            (table.where(F.col(at) <= F.lit(moment)) if at else table).write.parquet(table_path(known, name))
        found = history.valence_score_history(spark, folder, out_root)
        want = rows_of(curation.document_scores_upsert(spark, known, out_root))
        assert want and rows_of(history.scores_at(found, F.lit(moment))) == want
        if share == 1:
            assert rows_of(found.where("valid_to IS NULL")) == want


def periods_in_order(events):
    """Periods of one article from (at, delivery, edit), by going through them in order."""
    found, delivery, edit, now = [], None, None, None
    for at, new_delivery, new_edit in sorted(events, key=lambda e: e[0]):
        delivery = new_delivery or delivery
        edit = max(filter(None, (edit, new_edit)), key=lambda e: e[0], default=None)
        score = edit[1:] if edit else delivery and delivery[5:]
        state = (*delivery[2:5], *score) if delivery and delivery[1] and score[0] is not None else None
        if state != now:
            if now:
                found[-1][1] = at
            if state:
                found.append([at, None, *state])
            now = state
    return found


def test_periods_equal_a_walk_through_all_moments(spark):
    draw, rows = random.Random(5), []
    for doc in range(40):
        for hour in draw.sample(range(96), draw.randint(1, 30)):
            at, score = dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour), lambda: draw.choice([(None, None), (1.0, 2), (2.0, 2)])
            delivery = (at, draw.random() < 0.8, None, draw.choice(["a", None]), "s", *score()) if draw.random() < 0.7 else None
            edit = (draw.randint(1, 9) * 100 + hour, *score()) if delivery is None or draw.random() < 0.3 else None
            rows.append((doc, at, delivery, edit))
    score = "article_sentiment: double, num_scored_sentences: bigint"
    schema = f"doc_id bigint, at timestamp, delivery struct<at: timestamp, usable: boolean, date: date, country: string, source: string, {score}>, edit struct<revision: int, {score}>"
    found = {}
    for r in history.score_periods(spark.createDataFrame(rows, schema)).orderBy("doc_id", "valid_from").collect():
        found.setdefault(r.doc_id, []).append(list(r)[1:])
    want = {doc: periods_in_order([r[1:] for r in rows if r[0] == doc]) for doc in range(40)}
    assert found == {doc: periods for doc, periods in want.items() if periods}
