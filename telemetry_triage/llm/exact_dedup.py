"""Removing documents whose texts are the same but for the case of A-Z.

Each task summarises its texts in a counting quotient filter: 64-bit
fingerprints whose high bits pick a run and whose low bits are kept in order
within the run, each with a count. Such filters merge without loss by merging
their sorted remainders, so copies are found without moving any text. Only
documents whose fingerprint occurs more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

#: Distinct fingerprints that one merge task holds, on average.
FILTER_ENTRIES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class CountingQuotientFilter:
    """A multiset of unsigned 64-bit fingerprints, split into quotient and remainder."""

    def __init__(self, run_sizes: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> None:
        self.run_sizes, self.remainders, self.counts = run_sizes, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> CountingQuotientFilter:
        """Sort fingerprints into runs; equal ones become one entry with their summed count."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][:len(fingerprints)])
        sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
        entries = fingerprints[first]
        shift = np.uint64(64 - quotient_bits)
        runs = np.bincount((entries >> shift).astype(np.int64), minlength=1 << quotient_bits)
        return cls(runs.astype(np.uint32), entries & ((np.uint64(1) << shift) - np.uint64(1)), sums)

    @property
    def quotient_bits(self) -> int:
        return len(self.run_sizes).bit_length() - 1

    def fingerprints(self) -> np.ndarray:
        """The fingerprints in ascending order, put together from run and remainder."""
        quotients = np.repeat(np.arange(len(self.run_sizes), dtype=np.uint64), self.run_sizes)
        return quotients << np.uint64(64 - self.quotient_bits) | self.remainders

    def merge(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        """The filter of both multisets; no entry or count is lost."""
        return self.of(np.concatenate([self.fingerprints(), other.fingerprints()]),
                       np.concatenate([self.counts, other.counts]), self.quotient_bits)


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, SHA-256 of the text with A-Z lower-cased, and a fingerprint."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes A-Z alone
            found = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column(1)]
            marks = np.frombuffer(b"".join(d[:8] for d in found), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()), pa.array(marks)],
                names=["doc_id", "digest", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        digest, "doc_id long, digest binary, fingerprint long")


def repeated_fingerprints(digests: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that occur more than once, from one filter per task."""
    slices = max(1, -(-rows // FILTER_ENTRIES))
    slice_bits = (slices - 1).bit_length()
    quotient_bits = 12  # of the 64 - slice_bits that are left in a slice

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        marks = np.concatenate(marks) if marks else np.zeros(0, np.uint64)
        part = (marks >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else np.zeros(len(marks), np.int64)
        for k in np.unique(part).tolist():
            own = marks[part == k] << np.uint64(slice_bits)
            f = CountingQuotientFilter.of(own, np.ones(len(own), np.int64), quotient_bits)
            yield pa.RecordBatch.from_pylist([{
                "slice": k, "run_sizes": f.run_sizes.tobytes(), "remainders": f.remainders.tobytes(),
                "counts": f.counts.tobytes()}])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        read = [CountingQuotientFilter(np.frombuffer(r, np.uint32), np.frombuffer(m, np.uint64), np.frombuffer(c, np.int64))
                for r, m, c in zip(filters["run_sizes"], filters["remainders"], filters["counts"])]
        while len(read) > 1:  # pairwise, so that each entry is merged few times
            read = [a.merge(b) for a, b in zip(read[::2], read[1::2])] + read[len(read) // 2 * 2:]
        k = int(filters["slice"].iloc[0])
        own = read[0].fingerprints()[read[0].counts > 1] >> np.uint64(slice_bits)
        if slice_bits:
            own |= np.uint64(k) << np.uint64(64 - slice_bits)
        return pd.DataFrame({"fingerprint": own.view(np.int64)})

    filters = digests.select("fingerprint").mapInArrow(
        build, "slice long, run_sizes binary, remainders binary, counts binary")
    return filters.groupBy("slice").applyInPandas(merge, "fingerprint long")


def exact_copies(docs: DataFrame, work: Workspace) -> DataFrame:
    """Group the rows of ``docs`` by text, A-Z and a-z being the same.

    One row per row of ``docs``: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept, text_sha256. A null text counts as empty. Rows
    that repeat a doc_id with the same text share its decision; a group without
    any doc_id keeps null. Extra columns are ignored.
    """
    digests = work.store(text_digests(docs), "digests")
    suspects = work.store(repeated_fingerprints(digests, digests.count()), "repeated")
    texts = docs.select(F.col("doc_id").cast("long"), F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER).alias("body"))
    routed = digests.join(suspects, "fingerprint", "left_semi").select("doc_id", "digest").distinct()
    # Grouping on the bytes themselves verifies equality; copies collapse before they are shuffled.
    equal = texts.join(routed, F.equal_null(texts["doc_id"], routed["doc_id"])).select(
        texts["doc_id"], "digest", "body").where(
        F.col("digest") == F.unhex(F.sha2("body", 256))).groupBy("digest", "body").agg(
        F.max("doc_id").alias("largest"), F.count(F.lit(1)).alias("size"))
    groups = equal.groupBy("digest").agg(
        F.max("largest").alias("largest"), F.max("size").alias("size"), F.count(F.lit(1)).alias("texts")).select(
        "digest", "largest", F.when(F.col("texts") == 1, F.col("size")).otherwise(
            F.raise_error(F.lit("two texts share a SHA-256 digest"))).alias("size"))
    keep = F.coalesce("largest", "doc_id")
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.equal_null("doc_id", keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all documents; of each group the largest doc_id stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), Workspace(spark, "exact-copies"))
