"""The filter audit against a plain SQL statement, and its text measures against regular expressions."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np

from telemetry_triage.llm.filter_audit import (FILTER_AUDIT_SQL, audit_filters, audit_text_filters, measure_texts,
                                               text_measures)
from telemetry_triage.llm.staging import Workspace


def by_sql(**tables):
    con = duckdb.connect()
    for name, source in tables.items():
        con.execute(f"create view {name} as select * from {source}")
    return sorted(con.execute(FILTER_AUDIT_SQL).fetchall())


def test_measures_equal_those_of_regular_expressions():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aabcAB \n\t\x1cé\U0001f600#|　\r", k=rng.choice([0, 1, 3, 40, 400]))) for _ in range(500)]
    texts += ["x" * 300 + " " + "x" * 300 + " " + "x" * 299 + "y", "x" * 300, "", "last"]
    parts = [t.encode() for t in texts]
    got = measure_texts(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    for text, counts in zip(texts, got.tolist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert counts == [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
                          len(re.findall(r"[#$%&*|]", text))]


def test_all_orders_match_plain_sql(spark, small_dir):
    found = audit_text_filters(spark, small_dir)
    want = by_sql(documents=f"'{small_dir}/documents.parquet'", labels=f"'{small_dir}/labels.parquet'")
    assert sorted(map(tuple, found.collect())) == want and len(want) % 600 == 0


def test_odd_rows(spark, scratch):
    words = " ".join(f"word{i}" for i in range(250))
    rows = [(1, None, "en"), (2, "", "en"), (3, words, "en"), (4, words, None), (5, words.upper(), ""), (6, words + " $", "de"),
            (7, "same " * 400, "de"), (8, "x" * 100_000, "de"), (9, words, "de")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, digest string, part string")
    labels = spark.createDataFrame([(3, 1, None), (3, 1, None), (4, 1, 0), (5, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{scratch}/documents")
    labels.distinct().write.parquet(f"{scratch}/labels")
    found = audit_filters(docs, labels, Workspace(spark, "test"))
    assert sorted(map(tuple, found.collect())) == by_sql(
        documents=f"'{scratch}/documents/*.parquet'", labels=f"'{scratch}/labels/*.parquet'")
    # Without doc_id a text is a copy of any that has one, and of no other.
    loose = spark.createDataFrame([(None, words, None), (None, words, None), (1, words, None)], "doc_id long, text string, lang string")
    sums = audit_filters(loose, labels, Workspace(spark, "test")).where("filter_order = 'EABCD' and step = 1").first()
    assert (sums.kept, sums.removed) == (1, 2)


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert text_measures(docs).count() == audit_filters(docs, labels, Workspace(spark, "test")).count() == 0
