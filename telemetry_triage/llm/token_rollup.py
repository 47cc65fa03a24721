"""Totals of documents and tokens by source, language and tokenizer version.

The totals are kept up to date from changes alone: an insert adds a document's
count, a delete subtracts it, and a revised document does both. Each batch of
changes is stored under its id as one small sum per group, and the totals are
the sum of the batches. A batch submitted again changes nothing.

The counts of single documents are kept too, with a digest of each text. To bring the
totals up to date, only texts that were not seen before are tokenised, and the
difference between the old and the new counts is committed as one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.llm.tokens import ID_BYTES, encoder, tokenizer_path
from telemetry_triage.session import work_dir
from telemetry_triage.sources.files import exists, names_in
from telemetry_triage.sources.tables import read_table

GROUP = ("source", "lang", "tokenizer")
COUNTED = ("doc_id", *GROUP, "n_tokens")
_COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long, digest string"
VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def count_tokens(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """One row per document and tokenizer version, with a digest of the text; ``tokenizers`` maps versions to files."""

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, source, lang, texts, digest = batch.columns
            for version, path in tokenizers.items():
                encode = encoder(path).encode
                n = pa.array([len(encode(t.as_py())) // ID_BYTES for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_id, source, lang, pa.array([version] * len(n), pa.string()), n, digest],
                    names=[*COUNTED, "digest"])

    columns = [F.col("doc_id").cast("long")] + [F.col(c).cast("string") for c in ("source", "lang")]
    return docs.select(*columns, text.alias("text"), F.sha2(text, 256).alias("digest")).mapInArrow(count, _COUNTS)


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add all of ``counted``."""
    return counted.select(*COUNTED, F.lit(1).alias("sign"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``before`` into the counts ``after``.

    Rows that both hold cancel out, so unchanged documents give no change and a
    revised one gives a delete and an insert.
    """
    both = inserts(after).unionByName(before.select(*COUNTED, F.lit(-1).alias("sign")))
    net = both.groupBy(*COUNTED).agg(F.sum("sign").alias("sign"))
    return net.where(F.col("sign") != 0)


class TokenRollup:
    """Maintained totals in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def commit(self, batch_id: str, signed: DataFrame) -> None:
        """Apply a batch of changes once; a batch id seen before is left as it is."""
        target = f"{self._folder}/batch={batch_id}"
        if exists(self._spark, f"{target}/_SUCCESS"):
            return
        sums = signed.groupBy(*GROUP).agg(
            F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
        sums.coalesce(1).write.mode("overwrite").parquet(target)

    def _counts(self, state: int) -> DataFrame:
        """The documents' counts in a numbered state; state 0 has none."""
        if not state:
            return self._spark.createDataFrame([], _COUNTS)
        return self._spark.read.schema(_COUNTS).parquet(f"{self._folder}/counts/{state}")

    def _commit_state(self, state: int) -> None:
        """Apply what changed from the state before; nothing if that was done."""
        after = self._counts(state)
        self.commit(f"state-{state}", changes(self._counts(state - 1), after) if state > 1 else inserts(after))

    def update(self, docs: DataFrame, tokenizers: dict[str, str]) -> None:
        """Bring the totals up to date with ``docs``; an update that was interrupted is finished first."""
        states = [int(name) for name in names_in(self._spark, f"{self._folder}/counts")]
        last = max((s for s in states if exists(self._spark, f"{self._folder}/counts/{s}/_SUCCESS")), default=0)
        if not last:
            counts = count_tokens(docs, tokenizers)
        else:
            self._commit_state(last)
            digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
            seen = self._counts(last).select("digest", "tokenizer", "n_tokens").distinct()
            # A text counts as seen once every tokenizer has counted it.
            complete = seen.where(F.col("tokenizer").isin(*tokenizers)).groupBy("digest").agg(
                F.collect_list(F.struct("tokenizer", "n_tokens")).alias("found")).where(F.size("found") == len(tokenizers))
            listed = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                                 digest.alias("digest"))
            new = listed.select("digest").distinct().join(complete, "digest", "left_anti")
            fresh = docs.withColumn("_digest", digest).join(new.withColumnRenamed("digest", "_digest"), "_digest", "left_semi")
            reused = listed.join(complete, "digest").select("*", F.inline("found")).select(*COUNTED, "digest")
            counts = count_tokens(fresh, tokenizers).unionByName(reused)
        counts.write.mode("overwrite").parquet(f"{self._folder}/counts/{last + 1}")
        self._commit_state(last + 1)

    def totals(self) -> DataFrame:
        """Documents and tokens per group over all batches; groups without documents are left out."""
        batches = self._spark.read.option("basePath", self._folder).parquet(f"{self._folder}/batch=*")
        sums = batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where(F.col("documents") != 0)


def roll_up_tokens(spark: SparkSession, tables_dir: str, tokenizers: dict[str, str] | None = None) -> DataFrame:
    """Bring the token totals of all documents up to date, for every tokenizer version.

    The totals stay in the working folder of these tables, so a later run tokenises only
    texts that are new.

    One row per source, language and tokenizer: documents, tokens. A null text
    has no tokens but its document counts; a null source or language is a group
    of its own. Repeated rows count as often as they occur. No documents give no
    rows.
    """
    tokenizers = tokenizers or {name.removesuffix(".json"): tokenizer_path(name) for name in VOCABULARIES}
    rollup = TokenRollup(spark, work_dir(spark, tables_dir, "token-totals"))
    rollup.update(read_table(spark, tables_dir, "documents"), tokenizers)
    return rollup.totals()
