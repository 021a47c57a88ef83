"""Each query with reference SQL returns what its SQL states, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, sql_rows
from tonemeter.plans import curation, oracle, tone, valence
from tonemeter.streaming import articles as stream_articles
from tonemeter.streaming import revisions as stream_revisions

MODULES = [curation, valence, tone, stream_articles, stream_revisions]


def query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_matches_reference_sql(spark, sf001, name):
    df = query(name)(spark, sf001)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.select(*cols).collect()]
    assert spark_rows, "query returned no rows"
    assert_same(spark_rows, sql_rows(sf001, oracle.reference_sql()[name], cols))


@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = query(name)(spark, odd_dir)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.select(*cols).collect()]
    assert_same(spark_rows, sql_rows(odd_dir, oracle.reference_sql()[name], cols))
