"""Token ids in binary files that give any token without decoding a block.

A shard holds the ids of consecutive documents. Each id is split into chunks of
eight bits. The lowest chunks of all ids stand one after another; a bitmap tells
which ids continue, and their next chunks form the next level, and so on. A rank
directory counts the set bits before every 512th position, so the place of an
id's next chunk is found by one lookup and a short count.

Shard file, little-endian: the magic bytes, then unsigned 64-bit numbers of
documents, tokens and levels; doc_id and end position per document (signed
64-bit); per level the number of ids, their chunks, the bitmap, and the
directory (unsigned 64-bit).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.llm.tokens import ID_BYTES, encoder, tokenizer_path
from telemetry_triage.sources.tables import read_table

MAGIC = b"TOKDAC01"
CHUNK_BITS = 8
RANK_STEP = 512
END_ID = 2
#: A shard is closed after the document that brings it to this many tokens.
SHARD_TOKENS = 2_000_000
NO_DOC_ID = np.iinfo(np.int64).min


def encode_shard(doc_ids: list[int], ends: list[int], ids: np.ndarray) -> bytes:
    """The shard file for documents that end at positions ``ends`` of ``ids``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        before = np.concatenate([[0], np.cumsum(goes_on, dtype=np.uint64)])[:-1:RANK_STEP]
        levels += [np.array([len(rest)], "<u8"), rest.astype(np.uint8),
                   np.packbits(goes_on, bitorder="little"), before.astype("<u8")]
        rest = more[goes_on]
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], "<u8")
    parts = [head, np.array(doc_ids, "<i8"), np.array(ends, "<i8"), *levels]
    return MAGIC + b"".join(p.tobytes() for p in parts)


class TokenShard:
    """Reads tokens of a shard file held in memory."""

    def __init__(self, data: bytes) -> None:
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        self._data, self._at = data, len(MAGIC)
        documents, self.tokens, levels = map(int, self._next("<u8", 3))
        self.doc_ids, self.ends = self._next("<i8", documents), self._next("<i8", documents)
        self._levels = []
        for _ in range(levels):
            n = int(self._next("<u8", 1)[0])
            self._levels.append((self._next(np.uint8, n), self._next(np.uint8, -(-n // 8)),
                                 self._next("<u8", -(-n // RANK_STEP))))

    def _next(self, kind: str | type, n: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, n, self._at)
        self._at += found.nbytes
        return found

    def _rank(self, level: int, position: int) -> int:
        """Ids before ``position`` that continue on the next level."""
        chunks, bitmap, directory = self._levels[level]
        if position >= len(chunks):
            return len(self._levels[level + 1][0]) if level + 1 < len(self._levels) else 0
        block = position // RANK_STEP
        bits = np.unpackbits(bitmap[block * RANK_STEP // 8:position // 8 + 1], bitorder="little")
        return int(directory[block]) + int(bits[:position - block * RANK_STEP].sum())

    def token(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[position]) << (CHUNK_BITS * level)
            if not bitmap[position // 8] >> (position % 8) & 1:
                break
            position = self._rank(level, position)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        ids = np.zeros(stop - start, np.uint32)
        at = np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if start == stop:
                break
            ids[at] |= chunks[start:stop].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            bits = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")
            at = at[bits[start % 8:start % 8 + stop - start].astype(bool)]
            start = self._rank(level, start)
            stop = start + len(at)
        return ids


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and write shard files to ``folder`` in ascending doc_id order.

    Running the result writes the files; it has one row per file: range and
    number (their order is the order of the documents) and tokens. A file gets
    its name once it is whole, so a repeated task replaces it with its equal.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        doc_ids, ends, ids, number = [], [], bytearray(), 0

        def close() -> pa.RecordBatch:
            name = f"{part:08d}-{number:08d}.tokens"
            temporary = f"{root}/_{TaskContext.get().taskAttemptId()}-{name}"
            with files.open_output_stream(temporary) as out:
                out.write(encode_shard(doc_ids, ends, np.frombuffer(bytes(ids), "<u4")))
            files.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"range": [part], "number": [number], "tokens": [ends[-1]]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids += encode(text.as_py()) + end
                doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
                ends.append(len(ids) // ID_BYTES)
                if ends[-1] >= shard_tokens:
                    yield close()
                    doc_ids, ends, ids, number = [], [], bytearray(), number + 1
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "range long, number long, tokens long")


def read_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Per document in the shard files: doc_id, start among all tokens, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n, data in zip(*(batch.column(i) for i in range(3))):
                shard = TokenShard(data.as_py())
                starts = np.concatenate([[0], shard.ends[:-1]]).astype(np.int64)
                ids = memoryview(shard.slice(0, shard.tokens).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[ID_BYTES * a:ID_BYTES * b]) for a, b in zip(starts.tolist(), shard.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k.as_py()] * len(sums), pa.int64()), pa.array([n.as_py()] * len(sums), pa.int64()),
                     pa.array(shard.doc_ids, mask=shard.doc_ids == NO_DOC_ID), pa.array(starts),
                     pa.array(shard.ends - starts), pa.array(sums, pa.int64())],
                    names=["range", "number", "doc_id", "within", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(folder).select(
        F.regexp_extract("path", r"(\d+)-\d+\.tokens$", 1).cast("long").alias("range"),
        F.regexp_extract("path", r"-(\d+)\.tokens$", 1).cast("long").alias("number"), "content")
    found = files.mapInArrow(
        read, "range long, number long, doc_id long, within long, n_tokens long, ids_crc32 long")
    ranges = shards.groupBy("range").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("tokens").over(earlier.orderBy("range")), F.lit(0)).alias("base"))
    starts = shards.join(ranges, "range").select("range", "number", (F.col("base") + F.coalesce(
        F.sum("tokens").over(earlier.partitionBy("range").orderBy("number")), F.lit(0))).alias("before"))
    return found.join(starts, ["range", "number"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def store_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to shard files and read them back.

    One row per document, from the files: doc_id, start, n_tokens (with the end
    token), ids_crc32. A null text counts as empty. Rows that repeat a doc_id
    stand side by side; a null doc_id comes first and stays null. No documents
    give no files and no rows.
    """
    work = Workspace(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    shards = work.store(write_shards(docs, work.path("shards"), tokenizer or tokenizer_path("word_bpe_49k.json")), "written")
    if shards.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_documents(spark, work.path("shards"), shards)
