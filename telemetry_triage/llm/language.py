"""Language identification with labelled spans for texts that mix languages.

The script of a word narrows the languages it can be in, and its letter triples
score them. Viterbi decoding then labels all words of a text at once: changing
the language costs a fixed penalty, so single odd words do not break a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.sampling import about, in_fold
from telemetry_triage.sources.tables import read_table

UNDETERMINED = "und"
#: Documents per language that the scores are fitted on.
FIT_DOCUMENTS = 1500
#: What a change of language costs, in log likelihood.
SWITCH_PENALTY = 12.0
#: A language is possible for a script that at least this share of its words is in.
SCRIPT_SHARE = 0.01
EXCLUDED_SCORE = -20.0
REMEMBERED_WORDS = 400_000
FOLDS, HELD_OUT = 4, 2

#: Scripts by the first and last code points of their main ranges; other letters count as Latin.
SCRIPTS = {
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_LETTERS = re.compile(r"[^\W\d_]+")


def script_of(letter: str) -> str:
    """The script of a letter, by range."""
    code = ord(letter)
    if code >= 0x370:
        for name, ranges in SCRIPTS.items():
            if any(low <= code <= high for low, high in ranges):
                return name
    return "Latin"


def letter_triples(word: str) -> tuple[str, list[str]]:
    """Script and overlapping letter triples of a word, its ends marked; no letters give none."""
    letters = "".join(_LETTERS.findall(word)).lower()
    if not letters.isascii() and not letters.isalpha():  # the pattern takes some numbers for letters
        letters = "".join(filter(str.isalpha, letters))
    if not letters:
        return "", []
    marked = f" {letters} "
    return script_of(letters[0]), [marked[i:i + 3] for i in range(len(marked) - 2)]


class LanguageModel:
    """Scores words by language and labels the spans of a text."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has columns lang, kind (triple or script), value and n."""
        self.languages = sorted(counts["lang"].unique())
        table = {kind: rows.pivot_table(index="value", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(
            columns=self.languages, fill_value=0) for kind, rows in counts.groupby("kind")}
        size = len(self.languages)
        triples = table.get("triple", pd.DataFrame(np.zeros((0, size))))
        seen = triples.to_numpy(float) + 0.5
        scores = np.log(seen / seen.sum(axis=0)) if len(seen) else seen
        if self.languages:
            scores -= scores.mean(axis=1, keepdims=True)
        # The last row stands for triples that were never seen.
        self._scores = np.vstack([scores, np.zeros(size)]).astype(np.float32)
        self._rows = {t: i for i, t in enumerate(triples.index)}
        scripts = table.get("script", pd.DataFrame(np.zeros((0, size))))
        share = scripts.to_numpy(float) / np.maximum(scripts.to_numpy(float).sum(axis=0), 1)
        self._excluded = {s: np.where(x >= SCRIPT_SHARE, 0, EXCLUDED_SCORE).astype(np.float32)
                          for s, x in zip(scripts.index, share) if (x >= SCRIPT_SHARE).any()}
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._words = np.zeros((1 << 16, len(self.languages)), np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row of scores per word; a word without letters scores nothing."""
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            if len(self._known) > REMEMBERED_WORDS:
                self._forget()
                new = list(dict.fromkeys(words))
            unseen, rows, begins, excluded, size = len(self._rows), [], [], [], len(self._known)
            for word in new:
                script, triples = letter_triples(word)
                begins.append(len(rows))
                rows += [self._rows.get(t, unseen) for t in triples] or [unseen]
                excluded.append(self._excluded.get(script))
            found = np.add.reduceat(self._scores[rows], begins, axis=0)
            for i, less in enumerate(excluded):
                if less is not None:
                    found[i] += less
            while size + len(new) > len(self._words):
                self._words = np.vstack([self._words, np.zeros_like(self._words)])
            self._words[size:size + len(new)] = found
            self._known.update(zip(new, range(size, size + len(new))))
        return self._words[[self._known[w] for w in words]]

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Main language, its share of the words, and the spans (begin, end, lang) in characters."""
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, []
        if not self.languages:
            return UNDETERMINED, 0.0, [{"begin": 0, "end": len(text), "lang": UNDETERMINED}]
        path = cheapest_labels(self.word_scores(text.split()), SWITCH_PENALTY)
        count = np.bincount(path, minlength=len(self.languages))
        main = int(count.argmax())
        if count[main] == len(path):
            spans = [{"begin": 0, "end": len(text), "lang": self.languages[main]}]
        else:
            places, spans = [m.span() for m in re.finditer(r"\S+", text)], []
            for label, words in groupby(range(len(path)), key=lambda i: path[i]):
                words = list(words)
                spans.append({"begin": places[words[0]][0], "end": places[words[-1]][1], "lang": self.languages[label]})
        return self.languages[main], float(count[main] / len(path)), spans


def cheapest_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row on the best path, where every change costs ``penalty``."""
    main = int(scores.sum(axis=0).argmax())
    if scores.shape[1] == 1:
        return np.zeros(len(scores), np.int64)
    # No stretch gains enough by other labels to pay for its changes: the main label stays.
    gain = np.delete(scores, main, axis=1).max(axis=1) - scores[:, main]
    total = np.concatenate([[0.0], np.cumsum(gain, dtype=float)])
    lowest = np.minimum.accumulate(total)
    if total.max() <= penalty and total[-1] - lowest[-1] <= penalty and (total - lowest).max() <= 2 * penalty:
        return np.full(len(scores), main)
    best, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(best)
        leader = best.index(top)
        top -= penalty
        came.append([leader if top > b else i for i, b in enumerate(best)])
        best = [(top if top > b else b) + s for b, s in zip(best, row)]
    label, path = best.index(max(best)), []
    for back in reversed(came):
        path.append(label)
        label = back[label]
    return np.array(path[::-1])


def fit_languages(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit word scores on about ``documents`` documents of each language in ``docs``.

    Only text and lang are used. The driver receives counts of letter triples and
    scripts, which do not grow with the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in t.split()]).value_counts()
                rows = [(kind, value, n) for word, n in words.items() for script, triples in [letter_triples(word)]
                        for kind, values in (("script", [script] if script else []), ("triple", triples)) for value in values]
                found = pd.DataFrame(rows, columns=["kind", "value", "n"]).groupby(["kind", "value"], as_index=False).sum()
                yield found.assign(lang=lang)[["lang", "kind", "value", "n"]]

    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = about(labelled, documents, "doc_id", by="lang").select("lang", "text").mapInPandas(
        count, "lang string, kind string, value string, n long")
    counts = counts.groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).where("kind = 'script' or n > 1")
    return LanguageModel(counts.toPandas())


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1) and spans.

    A null text, or one without letters, is ``und`` with score 0 and no spans.
    If the model has no languages, any other text is one ``und`` span with score 0.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            found = [model.label(t.as_py()) for t in batch.column(1)]
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<begin: int, end: int, lang: string>>")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from a model that has not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~in_fold("doc_id", FOLDS, HELD_OUT) & F.col("doc_id").isNotNull()))
    return label_languages(docs, model).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "lang_pred", "score", "spans")
