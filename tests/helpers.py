"""Comparison helpers: run reference SQL in DuckDB and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "articles", "article_revisions", "bias_articles", "stopwords", "valence_lexicon",
    "polarity_lexicon", "category_dictionary", "rewrite_rules", "topic_keywords",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows, columns=None):
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def assert_same(spark_rows, duck_rows, tol=1e-6):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or (
                    u is not None and v is not None and abs(u - v) <= tol * max(1.0, abs(u), abs(v))
                ), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


def sql_rows(folder: str, sql: str, columns: list[str]):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(r[names.index(c)] for c in columns) for r in rel.fetchall()]
