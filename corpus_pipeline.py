"""From raw documents to packed training sequences.

Documents without a recognisable language go first, then exact and near copies.
What is left is mixed to the sources' target weights and packed into sequences.
Every stage works on all that the one before kept, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.exact_dedup import exact_copies
from telemetry_triage.llm.language import UNDETERMINED, fit_languages, label_languages
from telemetry_triage.llm.mixing import words_taken
from telemetry_triage.llm.near_dedup import near_copies
from telemetry_triage.llm.packing import document_pieces, pack_pieces
from telemetry_triage.llm.staging import Workspace, number_rows
from telemetry_triage.llm.tokens import tokenizer_path
from telemetry_triage.sources.tables import read_table


#: Near copies share most of their runs of so many words.
SHINGLE_WORDS = 5


class _Rows:
    """Numbered rows of a stage, as a doc_id may be missing or repeated.

    A stage's decision is a short list of the rows that do not just stay, so the texts
    are neither copied nor, while the list is small, shuffled.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, job: str) -> None:
        self.work, self.columns, self.number = Workspace(spark, job), docs.columns, "row_number"
        while self.number in docs.columns:
            self.number += "_"
        self.all = number_rows(docs, self.work, self.number)
        #: The texts with their row numbers in place of doc_id.
        self.texts = self.all.select(F.col(self.number).alias("doc_id"), "text")

    def without(self, dropped: DataFrame) -> DataFrame:
        """All rows but those whose numbers are ``dropped``."""
        return self.all.join(self.work.store(dropped.toDF(self.number), "dropped"), self.number, "left_anti").select(*self.columns)

    def one_per_group(self, groups: DataFrame, first: Column) -> DataFrame:
        """All rows but those of ``groups`` (row number, group) after the group's smallest by ``first``."""
        grouped = self.all.select(self.number, first.alias("first")).join(groups.toDF(self.number, "group"), self.number)
        grouped = self.work.store(grouped, "grouped")
        kept = grouped.groupBy("group").agg(F.min(F.struct("first", self.number))[self.number].alias(self.number))
        return self.without(grouped.select(self.number).join(kept, self.number, "left_anti"))


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, null and empty texts among them, and name missing languages.

    Where no document names its language, none can be learned: all texts with letters
    stay, and their lang stays null. Repeated rows stay; no rows give none.
    """
    rows = _Rows(spark, docs, "languages")
    labels = label_languages(rows.texts, fit_languages(docs)).select(F.col("doc_id").alias(rows.number), F.when(
        F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")).alias("lang_found"), (F.size("spans") > 0).alias("lang_has_text"))
    unnamed = rows.all.where("lang is null").select(rows.number, F.lit(True).alias("lang_unnamed"))
    listed = rows.work.store(labels.join(unnamed, rows.number, "left").where("lang_unnamed or not lang_has_text").drop(
        "lang_unnamed"), "listed")
    kept = rows.all.join(listed, rows.number, "left").where(F.coalesce("lang_has_text", F.lit(True)))
    return kept.withColumn("lang", F.coalesce("lang", "lang_found")).select(*rows.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the largest doc_id."""
    rows = _Rows(spark, docs, "exact-copies")
    groups = exact_copies(rows.texts, rows.work).where("group_size > 1").select("doc_id", "keep_id")
    return rows.one_per_group(groups, F.struct(F.col("doc_id").isNull(), -F.col("doc_id").cast("decimal(20)")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of linked texts, that with the smallest doc_id."""
    rows = _Rows(spark, docs, "near-copies")
    groups = near_copies(rows.texts, rows.work, SHINGLE_WORDS).select("doc_id", "component_id")
    return rows.one_per_group(groups, F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents, by how much of each the mix takes.

    A document comes as often as the words taken from it make up its size, rounded: up
    to three times, or not at all. Texts without words go; no rows give none.
    """
    rows = _Rows(spark, docs, "mixing")
    times = words_taken(rows.all, rows.work, rows.number).select(rows.number, F.coalesce(F.round(
        F.try_divide("taken", "size")), F.lit(0)).cast("int").alias("mixed_times"))
    changed = rows.work.store(times.where("mixed_times != 1"), "times")
    mixed = rows.all.join(changed, rows.number, "left").withColumn("mixed_times", F.coalesce("mixed_times", F.lit(1)))
    return mixed.where("mixed_times > 0").withColumn(
        "mixed_copy", F.explode(F.sequence(F.lit(1), "mixed_times"))).select(*rows.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, one row per piece.

    Null texts count as empty, repeated rows are packed each, and no rows give none.
    """
    return pack_pieces(document_pieces(docs, tokenizer_path("byte_bpe_50k.json")), Workspace(spark, "packing"))


STAGES = [
    ("language", keep_recognised_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_targets),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    work, docs, before = Workspace(spark, "pipeline"), read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = work.store(stage(spark, docs, sf_dir), table)
        if before:
            work.drop(before)
        before = table
    return docs
