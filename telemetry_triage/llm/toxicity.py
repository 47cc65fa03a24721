"""Toxicity of documents and the sentences that cause it.

Labels are known for whole documents only. Each sentence gets a probability from
its words, and a document is toxic unless none of its sentences is (noisy-or).
Fitting that product to the document labels teaches the sentence scores, which
then point to the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.sampling import about, in_fold
from telemetry_triage.sources.tables import read_table

#: Labelled documents that the model is fitted on.
FIT_DOCUMENTS = 8000
#: Features must occur in so many of them, and differ between the labels by so many standard errors.
FEATURE_DOCUMENTS, TELLING = 5, 4.0
STEM_LETTERS = (4, 5, 6)
REMEMBERED_WORDS = 400_000
STEPS, STEP_SIZE, SHRINK = 150, 0.1, 2e-4
FOLDS, HELD_OUT = 5, 0

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """A word and its beginnings, which stand for its stem in languages that inflect or compound."""
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) > n)]


def sentence_words(text: str) -> list[set[str]]:
    """The distinct lower-case words of each sentence."""
    return [set(_WORD.findall(s)) for s in _SENTENCE.findall(text.lower())]


def telling_features(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """Number the features whose share of toxic and of other documents differs beyond chance."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        seen[int(label)].update({f for w in set(_WORD.findall(text.lower())) for f in features(w)})
    size = [max(1, sum(int(t) == label for t in toxic)) for label in (0, 1)]
    found = []
    for feature in seen[0].keys() | seen[1].keys():
        n = [seen[0][feature], seen[1][feature]]
        mean = sum(n) / sum(size)
        error = (mean * (1 - mean) * (1 / size[0] + 1 / size[1])) ** 0.5
        if sum(n) >= FEATURE_DOCUMENTS and error and abs(n[1] / size[1] - n[0] / size[0]) > TELLING * error:
            found.append(feature)
    return {f: i for i, f in enumerate(sorted(found))}


def fit_sentence_weights(texts: list[str], toxic: list[int]) -> tuple[dict[str, float], float]:
    """Feature weights and bias whose noisy-or over sentences best explains the labels.

    The likelihood is maximised by gradient steps of adaptive size; weights are
    shrunk towards zero, and features that end there are left out.
    """
    number = telling_features(texts, toxic)
    words, sentence_of, document_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in sentence_words(text):
            own = [number[f] for w in sentence for f in features(w) if f in number]
            words += own
            sentence_of += [len(document_of)] * len(own)
            document_of.append(d)
    words, sentence_of, document_of = (np.array(x, np.int64) for x in (words, sentence_of, document_of))
    label = np.array(toxic, float)
    weights, first, second = (np.zeros(len(number) + 1) for _ in range(3))
    weights[-1] = -4.0  # the bias
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(sentence_of, weights[words], len(document_of))
        chance = 1 / (1 + np.exp(-z))
        clean = np.bincount(document_of, np.logaddexp(0, z), len(label))  # -log of the chance that no sentence is toxic
        slope = np.where(label > 0, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)[document_of] * chance / len(label)
        gradient = np.append(np.bincount(words, slope[sentence_of], len(number)), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - SHRINK * STEP_SIZE * step, 0)
    return {w: float(weights[i]) for w, i in number.items() if weights[i]}, float(weights[-1])


class SentenceScorer:
    """Applies feature weights to texts; the weights of whole words are remembered."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self._weights, self._bias, self._known = weights, bias, {}

    def _weigh(self, words: set[str]) -> float:
        total, known = self._bias, self._known
        for word in words:
            weight = known.get(word)
            if weight is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                weight = known[word] = sum(self._weights.get(f, 0.0) for f in features(word))
            total += weight
        return total

    def score(self, text: str) -> tuple[float, list[tuple[float, int, int]]]:
        """The document's score; probability, begin and end of each sentence that is more likely toxic than not."""
        clean, found = 0.0, []
        for match in _SENTENCE.finditer(text):
            z = self._weigh(set(_WORD.findall(match[0].lower())))
            clean += max(z, 0.0) + math.log1p(math.exp(-abs(z)))
            if z > 0:
                found.append((1 / (1 + math.exp(-z)), *match.span()))
        return -math.expm1(-clean), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> tuple[dict[str, float], float]:
    """Fit on about ``documents`` labelled documents, whose texts go to the driver."""
    chosen = about(labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic"), documents, "doc_id")
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    return fit_sentence_weights(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1), and the offending sentences with begin, end and score.

    A null or empty text has no sentence that could be toxic, so it scores 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(weights, bias)
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, places = [], []
            for text in batch.column(1):
                whole, sentences = scorer.score(text.as_py() or "")
                scores.append(whole)
                places.append([{"begin": b, "end": e, "score": s} for s, b, e in sentences])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(places, kind)], names=["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, sentences array<struct<begin: int, end: int, score: double>>")


def find_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", FOLDS, HELD_OUT))
    scored = score_toxicity(docs, *fit_toxicity(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
