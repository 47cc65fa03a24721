"""What text filters remove, alone and in every order of application.

Five filters are compared: too few words, too few different words, too many
capitals, special marks, and texts that an earlier document has already. Which of
them look useful depends on those that ran before, so all orders are counted.

The text measures come from one pass of a byte transducer: a table gives the state
after each byte, another one what the byte adds (a word's begin, a capital, a code
point, a mark). Words go into a hash table of their places in the text, in which
equal hashes count as equal words only if their bytes are equal.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
MARKS = b"#$%&*|"
#: Texts are measured together up to so many bytes, and longer ones alone.
SLICE_BYTES = 1 << 22
#: Longer words are hashed and compared whole instead of eight bytes at a time.
LONG_WORD = 128

GAP, WORD = 0, 1
BEGIN, CAPITAL, POINT, MARK = 1, 2, 4, 8
_BYTE = np.arange(256)
#: The state after a byte. It depends on the byte alone, so all bytes can be looked up at once.
STATE_AFTER = np.where(np.isin(_BYTE, list(b"\t\n\v\f\r ")), GAP, WORD).astype(np.uint8)
_ADDS = (CAPITAL * ((_BYTE >= ord("A")) & (_BYTE <= ord("Z"))) + POINT * ((_BYTE & 0xC0) != 0x80)
         + MARK * np.isin(_BYTE, list(MARKS)))
#: What a byte adds, by the state before it.
ADDS = np.stack([_ADDS + BEGIN * (STATE_AFTER == WORD), _ADDS]).astype(np.uint8)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class _Words:
    """Words of a buffer, by where they begin and end and the text that holds them."""

    def __init__(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, text: np.ndarray) -> None:
        self._data, self._begin, self._length, self._text = data, begin, length, text
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
        self._hash = text.astype(np.uint64) * _MIX
        long = length > LONG_WORD
        for at, some in self._eights(np.flatnonzero(~long)):
            mixed = (self._hash[some] ^ self._bytes(some, at)) * _MIX
            self._hash[some] = mixed ^ (mixed >> np.uint64(32))
        for i in np.flatnonzero(long).tolist():
            self._hash[i] ^= np.uint64(hash(self._whole(i)) & 0xFFFFFFFFFFFFFFFF)

    def _whole(self, word: int) -> bytes:
        return self._data[self._begin[word]:self._begin[word] + self._length[word]].tobytes()

    def _eights(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The places of eight bytes within words, with the words that reach them."""
        at = 0
        while len(words):
            yield at, words
            at += 8
            words = words[self._length[words] > at]

    def _bytes(self, words: np.ndarray, at: int) -> np.ndarray:
        return self._eight[self._begin[words] + at] & _KEEP[np.minimum(self._length[words] - at, 8)]

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self._hash[a] == self._hash[b]) & (self._length[a] == self._length[b]) & (self._text[a] == self._text[b])
        unsure = np.flatnonzero(same & (a != b))
        long = self._length[a[unsure]] > LONG_WORD
        for i in unsure[long].tolist():
            same[i] = self._whole(a[i]) == self._whole(b[i])
        unsure, at = unsure[~long], 0
        while len(unsure):
            equal = self._bytes(a[unsure], at) == self._bytes(b[unsure], at)
            same[unsure[~equal]] = False
            at += 8
            unsure = unsure[equal & (self._length[a[unsure]] > at)]
        return same

    def distinct(self) -> np.ndarray:
        """One word of each set of equal words in the same text.

        All words look for their slot at once. One of those that meet in a free slot
        takes it; words that differ from the slot's own go on to the next.
        """
        slots = 1 << (2 * len(self._begin)).bit_length()
        table = np.full(slots, -1)
        slot = (self._hash & np.uint64(slots - 1)).astype(np.int64)
        looking = np.arange(len(self._begin))
        while len(looking):
            free = table[slot[looking]] < 0
            table[slot[looking[free]]] = looking[free]
            looking = looking[~self._equal(looking, table[slot[looking]])]
            slot[looking] = (slot[looking] + 1) & (slots - 1)
        return table[table >= 0]


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words, distinct words, capitals, code points and marks (columns) of each text in a UTF-8 buffer."""
    texts = len(offsets) - 1
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    out = np.zeros((texts, 5), np.int64)
    if not len(data):
        return out
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    after = STATE_AFTER[data]
    before = np.concatenate([[GAP], after[:-1]]).astype(np.uint8)
    before[offsets[filled]] = GAP
    adds = ADDS.ravel()[before.astype(np.int16) << 8 | data]
    for column, what in ((2, CAPITAL), (3, POINT), (4, MARK)):
        out[filled, column] = np.add.reduceat(adds & what != 0, offsets[filled], dtype=np.int64)
    # A word's last byte is followed by a gap or by the next text.
    follows = np.concatenate([after[1:], [GAP]]).astype(np.uint8)
    follows[offsets[filled + 1] - 1] = GAP
    begin = np.flatnonzero(adds & BEGIN)
    length = np.flatnonzero(after > follows) + 1 - begin
    text = np.searchsorted(offsets, begin, "right") - 1
    out[:, 0] = np.bincount(text, minlength=texts)
    out[:, 1] = np.bincount(text[_Words(data, begin, length, text).distinct()], minlength=texts)
    return out


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, part (its lang), the counts of its text and a SHA-256 digest of it."""
    counts = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_marks"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2).cast(pa.large_binary()), b"")
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
            found, at = [np.zeros((0, 5), np.int64)], 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
                found.append(measure_texts(data, offsets[at:end + 1]))
                at = end
            digests = [hashlib.sha256(data[b:e]).digest() for b, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), *map(pa.array, np.concatenate(found).T)],
                names=["doc_id", "part", "digest", *counts])

    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, part string, digest binary, " + ", ".join(f"{c} long" for c in counts))


def failed_filters(measures: DataFrame) -> DataFrame:
    """``measures`` with ``failed``, the sum of 1, 2, 4, 8 and 16 for the filters A to E that the text fails."""
    # Only the first document of a text joins, so that a much copied text is no hot key.
    first = measures.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_doc_id"))
    is_first = F.equal_null("doc_id", "first_doc_id") & (F.col("digest") == F.col("first_digest"))
    fails = [F.col("n_words") < MIN_WORDS,
             100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             100 * F.col("n_capitals") > MAX_CAPITAL_PERCENT * F.col("n_chars"),
             F.col("n_marks") > 0,
             F.col("first_digest").isNull()]
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return measures.join(first, is_first, "left").select(*measures.columns, failed.alias("failed"))


def _situations() -> Column:
    """Every filter (bit) with every set of filters before it, and the orders in which that happens."""
    orders: dict[tuple[int, int], list[str]] = {}
    for order in map("".join, permutations(FILTERS)):
        earlier = 0
        for letter in order:
            own = 1 << FILTERS.index(letter)
            orders.setdefault((earlier, own), []).append(order)
            earlier |= own
    rows = [{"earlier": e, "own": o, "step": 1 + e.bit_count(), "orders": found} for (e, o), found in orders.items()]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<earlier:int,own:int,step:int,orders:array<string>>>")


def audit_filters(docs: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """What each filter does at each step of all 120 orders, per part (language) of ``docs``.

    A null text counts as empty and a null lang as the part ''. A text is a copy if a
    smaller doc_id has the same; rows without doc_id come after all others, and rows
    that repeat a doc_id are counted each. Among repeated rows of ``labels`` the
    highest value counts. Extra columns are ignored; without documents there are no rows.
    """
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counted = failed_filters(work.store(text_measures(docs), "measures")).join(marked, "doc_id", "left").groupBy(
        "part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    earlier, own = F.col("failed").bitwiseAND(F.col("at.earlier")) != 0, F.col("failed").bitwiseAND(F.col("at.own")) != 0

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    steps = counted.withColumn("at", F.explode(_situations())).groupBy("part", "at").agg(
        total("n", ~earlier & ~own).alias("kept"),
        total("n", ~earlier & own).alias("removed"),
        total("n", earlier & own).alias("redundant"),
        total("n", F.col("failed") == F.col("at.own")).alias("unique_fails"),
        total("good", ~earlier & own).alias("good_lost"),
        total("toxic", ~earlier & own).alias("toxic_lost"))
    removed = steps.groupBy("part", F.col("at.own").alias("own")).agg(
        F.sum(F.col("removed") * F.size("at.orders")).alias("shapley"))
    return steps.withColumn("own", F.col("at.own")).join(removed, ["part", "own"]).select(
        "part", F.explode("at.orders").alias("filter_order"), F.col("at.step").alias("step"),
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_text_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                         Workspace(spark, "filter-audit"))


#: The same audit as one statement, over tables without repeated ids.
FILTER_AUDIT_SQL = r"""
with words as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents),
fails as (
    select w.part, coalesce(l.quality = 1, false) as good, coalesce(l.toxic = 1, false) as toxic,
           {'A': len(words) < 200,
            'B': 100 * len(list_distinct(words)) < 50 * len(words),
            'C': 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * length(body),
            'D': regexp_matches(body, '[#$%&*|]'),
            'E': w.doc_id > min(w.doc_id) over (partition by body)} as f
    from words w left join labels l using (doc_id)),
letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as x),
orders as (
    select a.x || b.x || c.x || d.x || e.x as filter_order
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
failed as (
    select part, good, toxic, concat(if(f.A, 'A', ''), if(f.B, 'B', ''), if(f.C, 'C', ''), if(f.D, 'D', ''), if(f.E, 'E', '')) as failed,
           count(*) as n
    from fails group by all),
steps as (
    select filter_order, step::int as step, filter_order[step] as own, filter_order[1:step - 1] as earlier
    from orders, range(1, 6) s(step)),
seen as (
    select part, filter_order, step, own, failed, good, toxic, n, contains(failed, own) as hit,
           translate(failed, earlier, '') != failed as gone
    from failed, steps),
counted as (
    select part, filter_order, step, own,
           coalesce(sum(n) filter (not gone and not hit), 0)::bigint as kept,
           coalesce(sum(n) filter (not gone and hit), 0)::bigint as removed,
           coalesce(sum(n) filter (gone and hit), 0)::bigint as redundant,
           coalesce(sum(n) filter (failed = own), 0)::bigint as unique_fails,
           coalesce(sum(n) filter (not gone and hit and good), 0)::bigint as good_lost,
           coalesce(sum(n) filter (not gone and hit and toxic), 0)::bigint as toxic_lost
    from seen group by all)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) over (partition by part, own))::bigint as shapley
from counted
"""
