"""Token totals kept up to date from changes, against a full count."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

from telemetry_triage.llm.token_rollup import VOCABULARIES, TokenRollup, roll_up_tokens
from telemetry_triage.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_tokens int"


def full_count(rows):
    totals = Counter(), Counter()
    for name in VOCABULARIES:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        for _, text, lang, source, _ in rows:
            group = (source, lang, name.removesuffix(".json"))
            totals[0][group] += 1
            totals[1][group] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    return {(*group, n, totals[1][group]) for group, n in totals[0].items()}


def test_totals_follow_the_documents(spark, scratch):
    # Made-up documents: one leaves, one is revised, one moves, two come; copies, nulls and a clashing column.
    before = [(1, "one two", "en", "a", 0), (2, "three", "en", "a", 0), (2, "three", "en", "a", 0), (3, None, None, "b", 0),
              (4, "leaves", "de", "c", 0), (None, "one two", "en", None, 0)]
    after = [(1, "one two three", "en", "a", 0), *before[1:4], (5, "three", "fr", "a", 0), (6, "quite new", "en", "a", 0),
             (None, "one two", "en", "b", 0)]
    names = {name.removesuffix(".json"): tokenizer_path(name) for name in VOCABULARIES}
    rollup = TokenRollup(spark, f"{scratch}/totals")
    for rows in (before, after, after, []):
        rollup.update(spark.createDataFrame(rows, DOCS), names)
        assert {tuple(r) for r in rollup.totals().collect()} == full_count(rows)


def test_a_second_run_changes_nothing(spark, scratch):
    rows = [(1, "one two", "en", "a", 0), (2, "", "en", "a", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    for _ in range(2):
        assert {tuple(r) for r in roll_up_tokens(spark, scratch).collect()} == full_count(rows)
