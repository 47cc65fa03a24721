"""The documents that hold most of a query's rare words, ranked exactly.

A document is a sparse vector of integer term weights, a query one of term counts, and
the score is their inner product. Each task puts its documents, some thousand at a time,
into a ball tree. No document below a node scores more than the node's centroid does,
plus the node's radius times the length of the query. So each query opens the nodes from
the highest bound down, and stops once no bound reaches the worst of its best documents.

Bounds are rounded up, and the documents of an opened leaf are scored in integers. So the
ranking is exact, however loose the bounds are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

TOP = 20
#: Queries are searched in blocks of about so many bytes of text; each block reads all documents.
BLOCK_BYTES = 1 << 18
#: A tree holds documents with at most so many terms in all, or one document.
TREE_TERMS = 1 << 20
#: Documents in a leaf, at most.
LEAF = 64
#: What rounding may take from a bound, relative to the numbers that make it up.
SLACK = 1e-9

#: Letters, digits and all bytes beyond ASCII make up terms; A-Z become a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, the number of its terms, and the terms of the vocabulary with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                terms = text_terms(text.as_py())
                sizes.append(len(terms))
                found.append(Counter(filter(vocabulary.__contains__, terms)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array([[vocabulary[t] for t in f] for f in found], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


@dataclass
class Weighing:
    """What a term of a document is worth: the corpus counts and a weight per term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, terms: int) -> "Weighing":
        """The weighing of all ``vectors``; terms that no document has weigh most."""
        documents, total = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        holding = np.zeros(terms, np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        return cls(documents, total or 0, np.array(weights, np.int64))

    def worth(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The integer worth of ``count`` occurrences in documents with ``size`` terms."""
        length = 100 - 25 + 25 * size * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length))


class BallTree:
    """Documents as sparse rows (begin, terms, worths), halved until leaves are small.

    Nodes are numbered from the root, 0; node i has the children 2i + 1 and 2i + 2.
    """

    def __init__(self, begin: np.ndarray, terms: np.ndarray, worths: np.ndarray, queries: np.ndarray,
                 weights: np.ndarray) -> None:
        rows, sizes = len(begin) - 1, np.diff(begin)
        self.levels = max(0, math.ceil(math.log2(rows / LEAF)))
        # Worths are divided and queries multiplied by the same scale, which evens out rare and common terms.
        scale = np.sqrt(np.maximum(weights, 1))
        wanted = queries * scale
        value, row, width = worths / scale[terms], np.repeat(np.arange(rows), sizes), len(weights)
        square = np.bincount(row, value * value, rows)
        order, edges, bounds = np.arange(rows), np.array([0, rows]), []
        for level in range(self.levels + 1):
            nodes = len(edges) - 1
            node = np.empty(rows, np.int64)
            node[order] = np.repeat(np.arange(nodes), np.diff(edges))
            cell = node[row] * width + terms
            centre = np.bincount(cell, value, nodes * width) / np.repeat(np.maximum(np.diff(edges), 1), width)
            apart = square - 2 * np.bincount(row, value * centre[cell], rows)
            centre = centre.reshape(nodes, width)
            length = (centre * centre).sum(axis=1)
            apart += length[node]
            bounds.append(self._bounds(centre, length, wanted, apart[order], square[order], edges))
            if level == self.levels:
                break
            # Each node is halved by the distance from its row farthest from the centre.
            ranked = order[np.lexsort((apart[order], node[order]))]
            pivot = np.zeros((nodes, width))
            for i, last in enumerate(ranked[edges[1:] - 1].tolist()):
                own = slice(begin[last], begin[last + 1])
                pivot[i, terms[own]] = value[own]
            near = 2 * np.bincount(row, value * pivot.ravel()[cell], rows) - square
            order = order[np.lexsort((near[order], node[order]))]
            edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2]))
        self.bounds, self.order, self.edges = np.concatenate(bounds), order, edges
        # The rows of a leaf lie together.
        self.begin = np.concatenate([[0], np.cumsum(sizes[order])])
        moved = np.repeat(begin[order] - self.begin[:-1], sizes[order]) + np.arange(len(terms))
        self.terms, self.worths, self.queries = terms[moved], worths[moved], queries.astype(np.int64)

    @staticmethod
    def _bounds(centre: np.ndarray, length: np.ndarray, wanted: np.ndarray, apart: np.ndarray, square: np.ndarray,
                edges: np.ndarray) -> np.ndarray:
        """Per node and query, what no row below the node exceeds."""
        radius = np.sqrt(np.maximum(np.maximum.reduceat(apart, edges[:-1]), 0)
                         + SLACK * (length + np.maximum.reduceat(square, edges[:-1])))
        # Terms that no row of the node has add nothing to any score.
        reach = np.sqrt((centre > 0).astype(np.float64) @ (wanted * wanted).T)
        return np.ceil((centre @ wanted.T + radius[:, None] * reach) * (1 + SLACK)) + 1

    def leaves(self, query: int, least: Callable[[], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the leaves that may reach ``least()``, the most promising first."""
        bounds, inner = self.bounds[:, query], (1 << self.levels) - 1
        found = [(-bounds[0], 0)]
        while found and -found[0][0] >= least():
            _, node = heapq.heappop(found)
            if node < inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(found, (-bounds[child], child))
                continue
            first, last = self.edges[node - inner], self.edges[node - inner + 1]
            begin = self.begin[first:last + 1]
            own = slice(begin[0], begin[-1])
            yield self.order[first:last], np.add.reduceat(
                self.worths[own] * self.queries[query][self.terms[own]], begin[:-1] - begin[0])


def _best(vectors: DataFrame, queries: np.ndarray, weighing: Weighing, top: int) -> DataFrame:
    """Each task's best documents for every query: query, doc_id and score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best so far as (-score, without doc_id, doc_id), so that they sort by rank.
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            begin = batch.column(2).offsets.to_numpy()
            terms, counts = (batch.column(i).values.to_numpy() for i in (2, 3))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(begin, begin[at] + TREE_TERMS, "right")) - 1)
                own = slice(begin[at], begin[end])
                size = np.repeat(batch.column(1)[at:end].to_numpy(), np.diff(begin[at:end + 1]))
                tree = BallTree(begin[at:end + 1] - begin[at], terms[own], weighing.worth(terms[own], counts[own], size),
                                queries, weighing.weights)
                ids = batch.column(0)[at:end].to_pylist()
                for query, found in enumerate(best):
                    for rows, scores in tree.leaves(query, lambda: -found[-1][0] if len(found) == top else 1):
                        high = scores >= (-found[-1][0] if len(found) == top else 1)
                        if high.any():
                            found += [(-s, ids[r] is None, ids[r] or 0) for r, s in zip(rows[high].tolist(), scores[high].tolist())]
                            found.sort()
                            del found[top:]
                at = end
        rows = [(q, None if loose else i, -s) for q, found in enumerate(best) for s, loose, i in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.int64()))], names=["query", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, work: Workspace, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count, so items without terms get no rows, and null or empty
    documents are never found. Equal scores rank by doc_id, rows without one last; rows of
    ``docs`` that repeat a doc_id rank each. Repeated rows of ``items`` count once, and
    other texts under the same item_id are items of their own. Extra columns are ignored.
    """
    items = items.select("item_id", F.col("text").cast("string")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        asked = [(i, Counter(text_terms(t))) for i, t in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).sort("item_id", "text").collect()]
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*(counts for _, counts in asked))))}
        queries = np.zeros((len(asked), len(vocabulary)))
        for row, (_, counts) in zip(queries, asked):
            row[[vocabulary[t] for t in counts]] = list(counts.values())
        vectors = work.store(term_vectors(docs, vocabulary), f"vectors-{block}")
        by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = _best(vectors, queries, Weighing.of(vectors, len(vocabulary)), top).withColumn(
            "rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
        ids = F.array(*[F.lit(i) for i, _ in asked]) if asked else F.array().cast("array<long>")
        ranked = best.select(F.get(ids, F.col("query")).alias("item_id"), "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that most resemble each benchmark item, to find leaked ones."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                          Workspace(spark, "lexical-search"))


#: The same ranking as one statement that scores all documents.
LEXICAL_SEARCH_SQL = r"""
with doc_terms as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents),
item_terms as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark),
sizes as (select doc_id, count(*) as n from doc_terms group by doc_id),
corpus as (select count(*) as docs, sum(n)::bigint as terms from sizes),
counts as (select doc_id, term, count(*) as tf from doc_terms group by all),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, corpus group by term),
scores as (
    select item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::bigint as score
    from item_terms join counts using (term) join weights using (term) join sizes using (doc_id), corpus
    group by all)
select item_id, (row_number() over best)::int as rank, doc_id, score
from scores where score > 0
window best as (partition by item_id order by score desc, doc_id)
qualify rank <= 20
"""
