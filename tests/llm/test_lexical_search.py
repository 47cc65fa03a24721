"""The exact search against a plain SQL statement that scores all documents."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from telemetry_triage.llm import lexical_search
from telemetry_triage.llm.lexical_search import LEXICAL_SEARCH_SQL, BallTree, rank_documents, search_benchmark, text_terms
from telemetry_triage.llm.staging import Workspace


def by_sql(tables, end=""):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from '{tables}/{name}.parquet{end}'")
    return sorted(con.execute(LEXICAL_SEARCH_SQL).fetchall())


def test_terms():
    assert text_terms("Ab-c_d ÄB\x7f9\x1c(x)") == [b"ab", b"c", b"d", "Äb".encode(), b"9", b"x"] and text_terms(None) == []


def test_ranking_matches_plain_sql(spark, mid_dir):
    assert sorted(map(tuple, search_benchmark(spark, mid_dir).collect())) == by_sql(mid_dir)


@pytest.mark.parametrize("block_bytes", [1 << 18, 100])
def test_odd_rows(spark, scratch, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abcdefghijklm", k=rng.choice([1, 5, 30])))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "-- ! --"), (1003, "a " * 50_000), (1004, "only"), (1005, rows[7][1])]
    items = [(1, "a b, C a?"), (2, None), (3, ""), (4, "nowhere"), (5, "only"), (6, "m l k j i h g f e d c b a")]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, rank string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = search_benchmark(spark, scratch).collect()
    assert sorted(map(tuple, found)) == by_sql(scratch, "/*.parquet") and {r.item_id for r in found} == {1, 5, 6}


def test_rows_without_doc_id_and_repeated_items(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a"), ("q", "a"), (None, "c")], "item_id string, text string")
    found = rank_documents(docs, items, Workspace(spark, "test")).collect()
    assert sorted((str(r.item_id), r["rank"], r.doc_id) for r in found) == [("None", 1, 4), ("q", 1, 3), ("q", 2, 3), ("q", 3, None)]


def test_no_rows_give_no_rows(spark):
    docs, items = (spark.createDataFrame([(1, "a")], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert rank_documents(docs.limit(0), items, Workspace(spark, "test")).count() == 0
    assert rank_documents(docs, items.limit(0), Workspace(spark, "test")).count() == 0


def test_no_row_exceeds_the_bound_of_its_nodes():
    rng = np.random.default_rng(3)
    rows, width = 1000, 300
    weights = rng.integers(0, 9000, width)
    topic = rng.integers(0, 10, rows)[:, None] == np.arange(width) // 30
    dense = np.where(rng.random((rows, width)) < 0.001 + 0.5 * topic, rng.integers(1, 10**6, (rows, width)) * weights, 0)
    dense[:, 0] = 5
    row, terms = np.nonzero(dense)
    queries = (rng.random((20, width)) < 0.4 * (np.arange(20)[:, None] // 2 == np.arange(width) // 30)).astype(float)
    tree = BallTree(np.searchsorted(row, np.arange(rows + 1)), terms, dense[row, terms], queries, weights)
    scores = dense @ queries.T.astype(np.int64)
    opened = 0
    for q in range(20):
        seen = {r: s for found, values in tree.leaves(q, lambda: 1) for r, s in zip(found.tolist(), values.tolist())}
        assert seen == dict(enumerate(scores[:, q].tolist())) or max(scores[:, q]) == 0
        high = int(np.sort(scores[:, q])[-3])
        reached = {r for found, _ in tree.leaves(q, lambda: high) for r in found.tolist()}
        assert set(np.flatnonzero(scores[:, q] >= high).tolist()) <= reached
        opened += len(reached)
    assert opened < 0.8 * 20 * rows
