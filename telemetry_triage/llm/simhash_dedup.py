"""Linking documents whose 64-bit similarity fingerprints differ in two bits at most.

A bit of a fingerprint is set if it is set in the hashes of over half of the text's
three-word runs. Fingerprints that are alike are found by a self-join of binary tries:
pairs of nodes are walked down together, the differing bits add up, and a pair is left
as soon as they exceed the error budget.

Two fingerprints within the budget agree in one of three blocks of their bits. So there
is a trie for each block, with that block's bits first, and the walk begins at the
nodes below it: each is a small trie of its own that one task joins with itself. Nodes
with too many fingerprints for that go some bits further down first, as pairs of
nodes, on all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.components import smallest_reachable
from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

RUN_WORDS, SEED, BITS = 3, 42, 64
#: Differing bits up to which fingerprints are linked.
ERROR_BUDGET = 2
#: First bit of each block and the bits in it; one block more than the errors.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints below a node that one task joins, and the bits by which larger nodes are split.
NODE_LIMIT, SPLIT_BITS = 1 << 17, 4
#: Node pairs that are walked down at a time.
WALKED_PAIRS = 1 << 16

BOTH, FIRST, SECOND = 0, 1, 2


def text_fingerprint(text: str | None) -> int:
    """The fingerprint of a text, A-Z lower-cased; 0 without words.

    Repeated runs count each time. A text with fewer than three words is one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # splits at ASCII white space only
    if not words:
        return 0
    joined, begins = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    runs = max(1, len(words) - RUN_WORDS + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[b:e - 1], SEED) for b, e in zip(begins[:runs], begins[min(RUN_WORDS, len(words)):])),
                         ">u8", runs)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, runs, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and the fingerprint of its text as a signed long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, fingerprint long")


def _up_to_highest(x: np.ndarray) -> np.ndarray:
    """All bits from the highest set one down."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x | x >> np.uint64(shift)
    return x


def _first_with_bit(values: np.ndarray, begin: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Per node, where the values with the node's highest differing ``bit`` begin."""
    while (open_ := begin < end).any():
        middle = (begin + end) // 2
        has = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        begin, end = np.where(open_ & ~has, middle + 1, begin), np.where(open_ & has, middle, end)
    return begin


def join_tries(values: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of values that differ in at most the budget of bits, in blocks.

    A node is a range of sorted distinct ``values``, that below one prefix. ``pairs`` has a
    row (begin, end, begin, end) for each pair of nodes to join; a node paired with
    itself gives pairs of its own values. The last pairs are walked down first, so that
    few wait at any time.
    """
    waiting = [(pairs, np.zeros(len(pairs), np.int64), np.full(len(pairs), ~np.uint64(0)))]
    while waiting:
        nodes, errors, below = waiting.pop()
        if len(nodes) > WALKED_PAIRS:
            waiting.append((nodes[WALKED_PAIRS:], errors[WALKED_PAIRS:], below[WALKED_PAIRS:]))
            nodes, errors, below = nodes[:WALKED_PAIRS], errors[:WALKED_PAIRS], below[:WALKED_PAIRS]
        a, a_end, b, b_end = nodes.T
        split_a, split_b = values[a] ^ values[a_end - 1], values[b] ^ values[b_end - 1]
        inner = _up_to_highest(split_a | split_b)
        # Both nodes branch below these bits, so that all their values share them.
        errors = errors + np.bitwise_count((values[a] ^ values[b]) & below & ~inner)
        kept = errors <= ERROR_BUDGET
        done = kept & (inner == 0)
        yield a[done & (a != b)], b[done & (a != b)]
        walk = np.flatnonzero(kept & (inner != 0))
        if not len(walk):
            continue
        nodes, errors, inner = nodes[walk], errors[walk], inner[walk]
        bit = inner ^ inner >> np.uint64(1)
        halves = []
        for begin, end, split in ((*nodes.T[:2], split_a[walk]), (*nodes.T[2:], split_b[walk])):
            middle = np.where((split & bit) != 0, _first_with_bit(values, begin, end, bit), end)
            halves.append(((begin, middle), (middle, end)))
        itself, met = nodes[:, 0] == nodes[:, 2], []
        for i, left in enumerate(halves[0]):
            for j, right in enumerate(halves[1]):
                real = (left[0] < left[1]) & (right[0] < right[1])
                if i > j:
                    real &= ~itself  # a node's halves meet once
                met.append((np.stack([*left, *right], axis=1)[real], errors[real], inner[real]))
        waiting.append(tuple(map(np.concatenate, zip(*met))))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let all places that the pairs connect have the same, smallest ``root``."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _below_blocks(nodes: DataFrame) -> DataFrame:
    """Each fingerprint in the trie of every block: its node below the block, and its bits from there on."""
    turned = [F.struct(F.lit(i).alias("trie"), F.shiftleft("fingerprint", at).bitwiseOR(
        F.shiftrightunsigned("fingerprint", BITS - at) if at else F.lit(0).cast("long")).alias("bits"),
        F.lit(size).alias("depth")) for i, (at, size) in enumerate(BLOCKS)]
    return nodes.select("fingerprint", F.explode(F.array(*turned)).alias("t")).select(
        F.xxhash64("t.trie", F.expr("shiftrightunsigned(t.bits, 64 - t.depth)")).alias("node"), F.lit(BOTH).alias("side"),
        F.lit(ERROR_BUDGET).alias("budget"), "t.depth", "t.bits", "fingerprint")


def _further_down(members: DataFrame) -> DataFrame:
    """Replace nodes (or pairs of nodes) by all pairs of their nodes some bits below that keep the budget."""
    own = F.expr(f"cast(shiftrightunsigned(shiftleft(bits, depth), {BITS - SPLIT_BITS}) as int)")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.expr(f"sequence(0, {(1 << SPLIT_BITS) - 1})"))).withColumn(
        "wrong", F.bit_count(F.col("own").bitwiseXOR(F.col("other"))))
    side = F.when((F.col("side") != BOTH) | (F.col("own") == F.col("other")), F.col("side")).when(
        F.col("own") < F.col("other"), FIRST).otherwise(SECOND)
    first = F.when(F.col("side") == SECOND, F.col("other")).otherwise(F.col("own"))
    second = F.when(F.col("side") == SECOND, F.col("own")).otherwise(F.col("other"))
    return met.where("wrong <= budget").withColumn("side", side).select(
        F.xxhash64("node", first, second).alias("node"), "side", (F.col("budget") - F.col("wrong")).alias("budget"),
        (F.col("depth") + SPLIT_BITS).alias("depth"), "bits", "fingerprint")


def _has_pairs() -> Column:
    both, first, second = (F.count_if(F.col("side") == s) for s in (BOTH, FIRST, SECOND))
    return (both > 1) | ((first > 0) & (second > 0))


def _link_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints below each node; rows come sorted by node, side and bits."""

    def links(node: np.ndarray, side: np.ndarray, bits: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.diff(node, prepend=node[0] - 1 if len(node) else 0))
        ends = np.append(new[1:], len(node))
        # With two sides, the first ends where the second begins.
        second = new + np.add.reduceat(side == FIRST, new) if len(new) else new
        two = second > new
        pairs = np.stack([new, np.where(two, second, ends), np.where(two, second, new), ends], axis=1)
        root = np.arange(len(node))
        for a, b in join_tries(bits.view(np.uint64), pairs):
            alike = np.bitwise_count((own[a] ^ own[b]).view(np.uint64)) <= ERROR_BUDGET  # were two nodes to share a hash
            _unite(root, a[alike], b[alike])
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], names=["a", "b"])

    waiting = [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
    for batch in batches:
        waiting = [np.concatenate([w, batch.column(i).to_numpy()]) for i, w in enumerate(waiting)]
        whole = int(np.searchsorted(waiting[0], waiting[0][-1])) if len(waiting[0]) else 0
        if whole:  # the last node may go on in the next batch
            yield links(*(w[:whole] for w in waiting))
            waiting = [w[whole:] for w in waiting]
    if len(waiting[0]):
        yield links(*waiting)


def linked_fingerprints(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all alike values of ``nodes`` (distinct fingerprints), if through others."""
    members, turn, found = _below_blocks(nodes), 0, None
    while True:
        members = work.store(members, f"members-{turn}")
        sizes = work.store(members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), _has_pairs().alias("pairs")).where(
            "pairs").select("node", "size"), f"sizes-{turn}")
        small = members.join(sizes.where(F.col("size") <= NODE_LIMIT), "node", "left_semi").select("node", "side", "bits", "fingerprint")
        links = small.repartition("node").sortWithinPartitions("node", "side", F.col("bits") < 0, "bits").mapInArrow(
            _link_nodes, "a long, b long")
        found = links if found is None else found.union(links)
        large = sizes.where(F.col("size") > NODE_LIMIT)
        if large.isEmpty():
            return found
        members, turn = _further_down(members.join(large, "node", "left_semi")), turn + 1


def link_by_fingerprint(docs: DataFrame, work: Workspace) -> DataFrame:
    """Group the rows of ``docs`` that are linked by fingerprints with at most two differing bits.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable over links. Null and empty texts have fingerprint zero
    and are linked like others. Rows without doc_id are linked too, but name no
    component: one that has only such rows keeps null. Rows that repeat a doc_id
    stay; extra columns are ignored.
    """
    signed = work.store(fingerprints(docs), "signed")
    nodes = work.store(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "nodes")
    linked = smallest_reachable(linked_fingerprints(nodes, work), work).toDF("fingerprint", "component")
    grouped = nodes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = work.store(grouped.join(smallest, "component").select("fingerprint", "component_id"), "named")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_alike_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by alike fingerprints, among all documents."""
    return link_by_fingerprint(read_table(spark, tables_dir, "documents"), Workspace(spark, "simhash-dedup"))
