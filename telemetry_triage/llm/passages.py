"""Finding passages that occur in several documents.

Texts are cut where a rolling hash of the last bytes has a certain pattern. The
cuts depend on the content around them only, so text inserted before a passage
does not move the cuts within it, and a repeated passage gives equal chunks.
Chunks whose digest occurs in several documents are joined into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

#: Bytes in a chunk: at least, about so many more until the next cut, and at most.
LEAST, MEAN_GAP, MOST = 12, 32, 256
#: Shorter repeats, such as common lines, are not reported.
SPAN_BYTES = 100

_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)


def cut_positions(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``.

    The gear hash adds a random number per byte and shifts left, here for all
    positions at once: windows of 1, 2, 4 and 8 bytes are put together to 16.
    """
    if not data:
        return []
    gear = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        longer = gear.copy()
        longer[width:] += gear[:-width] << np.uint32(width)
        gear = longer
    # The hash's high bits depend on all 16 bytes in part only through carries; mix them down.
    candidates = np.flatnonzero((gear >> np.uint32(8)) % np.uint32(MEAN_GAP) == 0) + 1
    ends, last = [], 0
    for end in candidates.tolist():
        while end - last > MOST:
            last += MOST
            ends.append(last)
        if end - last >= LEAST:
            ends.append(end)
            last = end
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk: doc_id, begin and end in bytes, and digest. No text has no chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # few texts at a time, as each gives many rows
                part = batch.slice(at, 256)
                counts, begins, ends, digests = [], [], [], []
                for text in part.column(1):
                    data = text.as_py() or b""
                    own = cut_positions(data)
                    starts = [0, *own[:-1]] if own else []
                    counts.append(len(own))
                    begins += starts
                    ends += own
                    digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, own)]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(begins, pa.int32()), pa.array(ends, pa.int32()),
                     pa.array(np.array(digests, np.uint64).view(np.int64))], names=["doc_id", "begin", "end", "digest"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        cut, "doc_id long, begin int, end int, digest long")


def repeated_spans(docs: DataFrame, work: Workspace, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Spans of text that also occur in other documents.

    Shared chunks that follow each other make up a stretch. A stretch of at least
    ``span_bytes`` bytes is cut into spans that occur in an earlier document and
    spans that do not, so every text stays in the first document that has it. An
    earlier text shorter than ``span_bytes`` is no span of its own and stays too.

    One row per span: doc_id, begin and end in the UTF-8 text, copies (the most
    places that a chunk of it occurs in), first_doc_id (the smallest doc_id among
    those with a part of it; for a span that stays, its own), and repeated: whether
    it occurs in an earlier document. Documents without such a stretch have no
    row, nor have null or empty texts and rows without doc_id. Rows that repeat a
    doc_id count as one document.
    """
    pieces = work.store(chunks(docs), "chunks")
    shared = pieces.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("first < last")
    found = pieces.join(shared.drop("last"), "digest").withColumn("repeated", F.col("doc_id") != F.col("first"))
    in_text = Window.partitionBy("doc_id").orderBy("begin", "end")
    apart = F.coalesce(F.col("begin") > F.lag("end").over(in_text), F.lit(True))
    changed = F.coalesce(F.col("repeated") != F.lag("repeated").over(in_text), F.lit(True))
    runs = found.withColumn("apart", apart.cast("int")).withColumn("starts", (apart | changed).cast("int")).withColumn(
        "stretch", F.sum("apart").over(in_text)).withColumn("run", F.sum("starts").over(in_text)).groupBy(
        "doc_id", "stretch", "run", "repeated").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.max("copies").alias("copies"), F.min("first").alias("first"))
    of_stretch = Window.partitionBy("doc_id", "stretch")
    in_stretch = of_stretch.orderBy("run")
    long_enough = runs.withColumn("bytes", F.max("end").over(of_stretch) - F.min("begin").over(of_stretch)).where(
        F.col("bytes") >= span_bytes).withColumn("repeated", F.col("repeated") & (F.col("end") - F.col("begin") >= span_bytes))
    starts = F.coalesce(F.col("repeated") != F.lag("repeated").over(in_stretch), F.lit(True)).cast("int")
    spans = long_enough.withColumn("starts", starts).withColumn("span", F.sum("starts").over(in_stretch)).groupBy(
        "doc_id", "stretch", "span", "repeated").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.max("copies").alias("copies"), F.min("first").alias("first"))
    return spans.select("doc_id", "begin", "end", "copies", F.when(F.col("repeated"), F.col("first")).otherwise(
        F.col("doc_id")).alias("first_doc_id"), "repeated")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several of all documents share."""
    return repeated_spans(read_table(spark, tables_dir, "documents"), Workspace(spark, "passages"))
