"""Packing documents into training sequences of a fixed number of tokens.

Every document is tokenised once and cut only if it is longer than a sequence.
The pieces are packed by best-fit decreasing in groups of bounded size. A lower
bound on the number of sequences certifies each group: if the group meets it, no
packing does better and the group is settled. From the other groups, the pieces
in sequences with room left are exchanged between groups and packed again, as
long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.llm.tokens import ID_BYTES, encoder, tokenizer_path
from telemetry_triage.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together in one task; about 1 MB of rows.
GROUP_PIECES = 20_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, row long, sequence_id long, offset long, loose boolean"


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full, but the first takes what is left over."""
    first = n_tokens % capacity or capacity
    return [first] + [capacity] * ((n_tokens - first) // capacity)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Tokenise each text, add ``end_id``, and give one row per piece with its checksum."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = encode(text.as_py()) + end, 0
                for k, length in enumerate(cut_lengths(len(ids) // ID_BYTES, capacity)):
                    part = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                    out.append((doc_id, k, start, length, zlib.crc32(part)))
                    start += length
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECE)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of ``lengths`` needs.

    The largest bound over two families of dual-feasible functions: thresholds
    that count long pieces whole and ignore short ones, and roundings of each
    length to multiples of 1/k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * size)
    cut = np.arange(0, capacity // 2 + 1)
    below = np.where(cut > 0, tokens[np.maximum(cut - 1, 0)], 0)
    whole = pieces[-1] - pieces[capacity - cut]
    between = tokens[capacity - cut] - below
    best = int((whole + -(-between // capacity)).max())
    for k in range(1, 33):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        # In units of 1 / (k * capacity), so that sums stay whole numbers.
        value = np.where(exact, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-(counts * value).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the longest pieces first, each where it leaves the least room.

    Returns each piece's sequence and offset, and the room left in each sequence.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    room: list[int] = []
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some open sequence has room for r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            r = length + (fitting & -fitting).bit_length() - 1
            s = open_by_room[r].pop()
            if not open_by_room[r]:
                rooms ^= 1 << r
        else:
            r, s = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = s, capacity - r
        room[s] = left = r - length
        if left:
            open_by_room[left].append(s)
            rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def _pack_groups(pieces: DataFrame, exchange: int, groups: int, capacity: int) -> DataFrame:
    """Pack each group; ``loose`` marks pieces worth exchanging."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        gap = len(room) > fewest_sequences(lengths, capacity)
        first = (exchange << 52) + (group["group"][0].as_py() << 24)
        return (group.drop_columns("group")
                .append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("loose", pa.array(gap & (room[sequence] > 0))))

    spread = F.pmod(F.xxhash64(F.lit(exchange), "row"), F.lit(groups))
    return pieces.withColumn("group", spread).groupBy("group").applyInArrow(pack, _PLACED)


def pack_pieces(pieces: DataFrame, work: Workspace, capacity: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and a gapless offset in it.

    ``pieces`` needs the columns of ``document_pieces``; each row is packed,
    repeated ones too. No rows give no sequences.
    """
    pieces = work.store(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = pieces.where(F.col("length") < capacity)
    settled, before, n = [full], None, waiting.count()
    previous = None
    for exchange in count():
        groups = max(1, -(-n // group_pieces))
        packed = work.store(_pack_groups(waiting, exchange, groups, capacity), f"packed-{exchange}")
        sequences, loose, loose_sequences = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if("loose"),
            F.count_if(F.col("loose") & (F.col("offset") == 0))).first()
        if before is not None and sequences >= before:
            settled.append(previous)
            break
        if groups == 1 or not loose:
            settled.append(packed)
            break
        settled.append(packed.where(~F.col("loose")))
        previous = packed.where("loose")
        waiting, before, n = previous.select(*pieces.columns), loose_sequences, loose
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part.drop("loose"))
    return out.drop("row")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most 2048 tokens as it can.

    One row per piece: doc_id, piece, start (tokens of its document before it),
    length, ids_crc32, sequence_id and offset. A null text counts as empty and
    is packed as its end token alone. Repeated rows are packed as often as they
    occur; a null doc_id stays null.
    """
    docs = read_table(spark, tables_dir, "documents")
    pieces = document_pieces(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return pack_pieces(pieces, Workspace(spark, "packing"))
