"""Language and toxicity models: decoding by brute force, accuracy on documents they have not seen."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetry_triage.llm.language import cheapest_labels, fit_languages, identify_languages, label_languages
from telemetry_triage.llm.near_dedup import near_copies
from telemetry_triage.llm.staging import Workspace
from telemetry_triage.llm.toxicity import SentenceScorer, find_toxic_documents, fit_sentence_weights


@pytest.mark.parametrize("seed", range(30))
def test_labels_are_the_best_of_all_paths(seed):
    scores = np.random.default_rng(seed).normal(0, 2, (6, 3))

    def worth(path):
        return sum(scores[i, p] for i, p in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    assert worth(cheapest_labels(scores, 1.5)) == pytest.approx(max(map(worth, product(range(3), repeat=6))))


def test_mixed_and_odd_texts_are_labelled(spark):
    english, german = "the weather is nice and they walk home", "das wetter ist schön und sie gehen nach hause"
    docs = spark.createDataFrame([(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(40)],
                                 "doc_id long, text string, lang string")
    texts = [(1, f"{english} {english} {german}"), (2, None), (3, "12 ! ² ½"), (4, ""), (None, german)]
    got = {r.doc_id: r for r in label_languages(
        spark.createDataFrame(texts, "doc_id long, text string"), fit_languages(docs)).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de"] and got[1].lang_pred == "en"
    assert texts[0][1][got[1].spans[1].begin:] == german
    assert [got[i].lang_pred for i in (2, 3, 4, None)] == ["und", "und", "und", "de"]


def test_languages_of_unseen_documents(spark, mid_dir):
    held = identify_languages(spark, mid_dir).where("held_out").join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_offending_sentence_is_found():
    # Made-up texts: one rude word in one sentence makes a document toxic.
    texts = [f"Calm words here {i}. You {'rotter' if i % 2 else 'friend'} there. More calm words." for i in range(200)]
    score, found = SentenceScorer(*fit_sentence_weights(texts, [i % 2 for i in range(200)])).score("All is calm. A rotter! Bye.")
    assert score > 0.5 and ["All is calm. A rotter! Bye."[b:e].strip() for _, b, e in found] == ["A rotter!"]


def test_toxicity_of_unseen_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    held = find_toxic_documents(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("toxic is not null")
    right, toxic, flagged = held.agg(F.expr("count_if(toxic = 1 and predicted = 1)"), F.expr("count_if(toxic = 1)"), F.expr("count_if(predicted = 1)")).first()
    assert right >= 0.85 * toxic and right >= 0.85 * flagged


def test_pipeline_decides_row_by_row(spark):
    # Made-up texts; ids are missing or repeated.
    one, two, three = (" ".join(f"{w}{c}" for c in "abcdefghijklmnop") for w in ("red", "blue", "green"))
    rows = [(None, one), (None, ""), (None, two), (None, two), (7, three), (7, one), (7, "1 2"), (8, three), (8, three)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    stages = dict(corpus_pipeline.STAGES)

    def left(stage, docs):
        return Counter((r.doc_id, r.text) for r in stages[stage](spark, docs, "").collect())

    assert left("language", docs) == Counter(r for r in rows if r[1] not in ("", "1 2"))
    spoken = docs.where("length(text) > 3")
    for stage, kept in (("exact copies", 8), ("near copies", 7)):
        assert left(stage, spoken) == Counter([(7, one), (None, two), (kept, three)])


def test_texts_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_recognised_languages(spark, docs, "").collect()] == [1]


def test_pipeline_compares_runs_of_five_words(spark):
    words = [f"word{i}" for i in range(400)]
    edited = ["other" if i % 40 == 20 else w for i, w in enumerate(words)]  # 0.82 by four words, 0.78 by five
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_copies(docs, Workspace(spark, "test")).where("kept").count() == 1
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 2


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_pipeline_stages_keep_the_columns_of_documents(spark, request, tables):
    docs = spark.read.parquet(f"{request.getfixturevalue(tables)}/documents.parquet").withColumn("times", F.lit("x"))
    work, columns = Workspace(spark, "test"), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and docs.count() > 0
        docs = work.store(stage(spark, docs, ""), name.replace(" ", "-"))
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
