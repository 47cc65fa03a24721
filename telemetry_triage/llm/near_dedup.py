"""Linking documents that share most of their word sequences.

A document is the set of its runs of a few words, four if not said otherwise. Minimum hashes of the set make
up several signatures, and each signature puts all documents in a sorted order
of its own. Documents with a long common prefix stand together there, so a
document's candidates are its neighbours, as far as they share the first hashes.
Where similar documents crowd, the neighbours share longer prefixes; where they
are sparse, short ones do. Candidates are confirmed on the full sets. Documents
already linked no longer count as neighbours, and every walk sorts by other runs of
the hashes, so that crowded documents get new neighbours. The walks end when one gives
no new link.

In a crowd, neighbours can still miss each other. So all documents that share first
hashes with one not linked to them are joined exactly at the end: two similar sets share
one of their rarest runs, and every pair that does is confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.components import smallest_reachable
from telemetry_triage.llm.staging import Workspace, small_batches
from telemetry_triage.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
#: Signatures, hashes in each, and the hashes that neighbours share at least.
#: Documents at the similarity of 0.8 then meet in some order but for 1 in 20,000.
TREES, DEPTH, SHALLOWEST = 10, 8, 2
#: Documents are compared with the neighbours in a window of this many; each stands once in
#: the middle half of a window, and so has a quarter of it on either side.
WINDOW = 128
#: Per order, a document's most alike neighbours that are confirmed on full sets.
NEAREST = 4
#: Share of equal hashes from which neighbours are candidates: four standard errors below 0.8.
ALIKE = 0.62

#: Hashes by which the orders of one walk start later than those of the walk before.
TURN = 3

_HASHES = TREES * DEPTH
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 1 << 63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, _HASHES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z lower-cased.

    A shorter text is one run; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # splits at ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64)
    length = min(words, len(hashes))
    run = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        run = (run ^ (run >> np.uint64(29))) * _MIX + hashes[k:k + len(run)]
    return np.unique((run ^ (run >> np.uint64(32))) * _MIX)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value over the set."""
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = (shingles[at:at + 4096, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=0))
    return least.astype(">u4")


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the whole set, and the signatures."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_hashes(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([minimum_hashes(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary")


def _alike_in_window(nodes: np.ndarray, component: np.ndarray, region: np.ndarray,
                     hashes: np.ndarray, begin: int, end: int, count: int) -> set[tuple[int, int]]:
    """For the documents from ``begin`` to ``end``, their ``count`` most alike neighbours in the window.

    Neighbours are of the same region and not yet linked to the document. Only the
    component with fewer documents in the window looks for neighbours in the other.
    """
    _, number, sizes = np.unique(component, return_inverse=True, return_counts=True)
    size = sizes[number]
    own = slice(begin, end)
    equal = np.zeros((end - begin, len(nodes)), np.int16)
    for k in range(hashes.shape[1]):
        equal += hashes[own, k, None] == hashes[None, :, k]
    equal[(region[own, None] != region[None, :]) | (component[own, None] == component[None, :]) |
          (size[own, None] > size[None, :])] = 0
    nearest = np.argsort(-equal, axis=1, kind="stable")[:, :count]
    at, rank = np.nonzero(np.take_along_axis(equal, nearest, 1) >= ALIKE * hashes.shape[1])
    a, b = nodes[own][at], nodes[nearest[at, rank]]
    return set(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))


def _path(turn: int, hashes: int) -> Column:
    """The first ``hashes`` of a row's signature for its ``tree``, in the given walk."""
    start = (F.col("tree") * DEPTH + turn * TURN) % _HASHES
    return F.substring(F.concat("signature", "signature"), start * 4 + 1, F.lit(hashes * 4))


def _regions(signed: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """The region of each document in every order, and the regions whose documents are not all linked."""
    first = _path(turn, SHALLOWEST)
    orders = signed.select("node", "component", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias(
        "tree")).select("node", "component", "tree", F.xxhash64("tree", first).alias("region"))
    return orders, orders.groupBy("region").agg(
        F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("region")


def neighbours(signed: DataFrame, turn: int = 0) -> DataFrame:
    """Candidate pairs a < b from all sorted orders of ``signed`` (node, component, signature)."""
    orders, crowded = _regions(signed, turn)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, begin, quarter = None, 0, WINDOW // 4
        for batch in batches:
            rows = (*(batch.column(i).to_numpy() for i in range(3)), np.frombuffer(
                b"".join(batch.column(3).to_pylist()), ">u4").reshape(-1, _HASHES).astype(np.uint32))
            waiting = rows if waiting is None else tuple(map(np.concatenate, zip(waiting, rows)))
            found: set[tuple[int, int]] = set()
            while len(waiting[0]) >= WINDOW:
                found |= _alike_in_window(*(w[:WINDOW] for w in waiting), begin, 3 * quarter, NEAREST)
                waiting, begin = tuple(w[2 * quarter:] for w in waiting), quarter
            yield pairs(found)
        if waiting is not None and len(waiting[0]) > begin:
            yield pairs(_alike_in_window(*waiting, begin, len(waiting[0]), NEAREST))

    def pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    # The node is part of the order, so that even equal signatures spread over tasks.
    near = orders.join(crowded, "region", "left_semi").select("node", "tree", "region").join(signed, "node").withColumn(
        "path", _path(turn, DEPTH))
    ordered = near.repartitionByRange("tree", "path", "node").sortWithinPartitions("tree", "path", "node")
    return ordered.select("node", "component", "region", "signature").mapInArrow(walk, "a long, b long").distinct()


def crowded_nodes(signed: DataFrame, turn: int) -> DataFrame:
    """The documents (node) that share a region with one not linked to them."""
    orders, crowded = _regions(signed, turn)
    return orders.join(crowded, "region", "left_semi").select("node").distinct()


def pairs_by_rare_shingles(sets: DataFrame, work: Workspace) -> DataFrame:
    """All pairs a < b of ``sets`` (node, component, shingles) that may be similar and are not linked.

    Shingles are ordered by how many documents have them; those of one component
    alone come first, as they are common to no pair. From the first common shingle
    of a pair on, both sets must have as many left as the pair needs in common. So
    documents that differ in too many shingles meet nowhere, however many they are.
    """
    held = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last")
    # The rank from the end is the number of shingles left, with the one itself.
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.col("n").desc(), F.col("shingle").desc()))
    rare = work.store(held.join(common.select("shingle", "n"), "shingle").withColumn("left", left).where(
        100 * F.col("left") >= SIMILARITY_PERCENT * F.col("size")).drop("n"), "rare")
    # Rows outside a shingle's largest component meet all others, so that linked documents cost no comparisons.
    main = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("components")).where(
        "components > 1").drop("components")
    met = rare.join(main, "shingle")
    x, y = met.where("component != main").alias("x"), met.alias("y")
    enough = (100 + SIMILARITY_PERCENT) * F.least("x.left", "y.left") >= SIMILARITY_PERCENT * (F.col("x.size") + F.col("y.size"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets (node, shingles) reach the similarity."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    common, total = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return both.where(100 * common >= SIMILARITY_PERCENT * (total - common)).select("a", "b")


def _word_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full sets (node, shingles) of the documents in ``nodes``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_hashes(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    return texts.join(nodes, "node", "left_semi").mapInArrow(shingle, "node long, shingles array<long>")


def _merge_linked(nodes: DataFrame, links: DataFrame, work: Workspace, turn: int) -> DataFrame:
    """``nodes`` with the components that ``links`` connect made one."""
    of = nodes.select("node", "component")
    merged = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select(
        F.col("ca").alias("a"), F.col("cb").alias("b"))
    smallest = smallest_reachable(merged, work, f"component-{turn}").toDF("component", "smallest")
    return work.store(nodes.join(smallest, "component", "left").select(
        "node", "signature", F.coalesce("smallest", "component").alias("component")), f"nodes-{turn}")


def link_crowded(docs: DataFrame, nodes: DataFrame, work: Workspace, turn: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add all links among the documents that crowd in the orders of the last walk, ``turn``."""
    sets = work.store(_word_sets(docs, work.store(crowded_nodes(nodes, turn), "crowded"), words), "crowded-sets")
    pairs = work.store(pairs_by_rare_shingles(sets.join(nodes.select("node", "component"), "node"), work), "crowded-pairs")
    links = work.store(confirmed(pairs, sets), "crowded-links")
    work.drop("crowded-sets")
    return nodes if links.isEmpty() else _merge_linked(nodes, links, work, turn + 1)


def link_nodes(docs: DataFrame, nodes: DataFrame, work: Workspace, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add to ``nodes`` (node, signature) the ``component`` that its links lead to."""
    nodes, tested = nodes.withColumn("component", F.col("node")), None
    turn = 0
    while True:
        pairs = neighbours(nodes, turn)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = work.store(pairs, f"pairs-{turn}")
        wanted = work.store(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), f"wanted-{turn}")
        sets = work.store(_word_sets(docs, wanted, words), f"sets-{turn}")
        links = work.store(confirmed(pairs, sets), f"links-{turn}")
        work.drop(f"sets-{turn}")
        tested = pairs if tested is None else tested.union(pairs)
        turn += 1
        if links.isEmpty():
            return link_crowded(docs, nodes, work, turn - 1, words)
        nodes = _merge_linked(nodes, links, work, turn)


def near_copies(docs: DataFrame, work: Workspace, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group the rows of ``docs`` that are linked by similar sets of runs of ``words`` words.

    One row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept. Documents with equal sets are one node
    from the start, so large groups of copies cost no comparisons. A null or empty
    text is linked with nothing. Rows that repeat a doc_id share its smallest
    component; rows without doc_id keep null and are always kept.
    """
    signed = work.store(signatures(docs, words), "signed")
    nodes = work.store(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.any_value("signature").alias("signature")), "nodes")
    linked = link_nodes(docs, nodes.select("node", "signature"), work, words).select("node", "component")
    components = nodes.join(linked, "node").select("digest", "component")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(components, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents; of each group the smallest doc_id stays."""
    return near_copies(read_table(spark, tables_dir, "documents"), Workspace(spark, "near-copies"))
