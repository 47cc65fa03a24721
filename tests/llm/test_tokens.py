"""Tokens: exact ids, shard round trips, packing, totals and mixing."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from telemetry_triage.llm import packing, token_store
from telemetry_triage.llm.mixing import source_targets, words_taken
from telemetry_triage.llm.staging import Workspace
from telemetry_triage.llm.token_rollup import TokenRollup, changes, inserts
from telemetry_triage.llm.tokens import encoder, tokenizer_path

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = ["One two!! three.\nFour, five###\nSÉ six. seven\n\neight", None, "", " ", "a  b\n\n c ", "Ünïcode ßtraße, it's 12 o'clock!", "<|endoftext|> x", "end<|endoftext|>more <|endoftext|> <|endoftext|>", "\x1c a\x85 b　", "word " * 5000, "a" * 9000]
DOCS = "doc_id long, text string, source string, length long, row string"


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def plain_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t.,!#$'aeiouABCéßÄ1\x1c\x85́"), st.characters(codec="utf-8")), max_size=60))
@settings(max_examples=300, deadline=None)
def test_ids_equal_the_tokenizers(name, text):
    assert np.frombuffer(encoder(tokenizer_path(name)).encode(text), "<u4").tolist() == plain_ids(name, text)


@given(st.lists(st.integers(0, 1 << 31), max_size=1500), st.data())
@settings(max_examples=50, deadline=None)
def test_shards_give_back_any_token(ids, data):
    shard = token_store.TokenShard(token_store.encode_shard([7], [len(ids)], np.array(ids, np.uint32)))
    assert shard.slice(0, len(ids)).tolist() == ids
    if ids:
        i, j = sorted(data.draw(st.tuples(*[st.integers(0, len(ids) - 1)] * 2)))
        assert shard.token(i) == ids[i] and shard.slice(i, j).tolist() == ids[i:j]


def test_stored_documents_come_back(spark, scratch):
    rows = [(len(TEXTS) - i, t, None, 0, "") for i, t in enumerate(TEXTS)] + [(None, "no id", None, 0, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(token_store.store_tokens(spark, scratch).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array(plain_ids(VOCABULARIES[1], text) + [2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces_fill_sequences(spark):
    rows = [(i % 40, TEXTS[i % len(TEXTS)], None, 0, "") for i in range(90)]
    pieces = packing.document_pieces(spark.createDataFrame(rows, DOCS), tokenizer_path(VOCABULARIES[0]), 512)
    got = packing.pack_pieces(pieces, Workspace(spark, "test"), 512, group_pieces=20).collect()
    ids = [plain_ids(VOCABULARIES[0], t) + [0] for t in TEXTS]
    assert sum(r.length for r in got) == sum(len(ids[i % len(TEXTS)]) for i in range(90))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)]).tolist()
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 512
    least = packing.fewest_sequences(np.array([r.length for r in got]), 512)
    assert least <= len(sequences) <= least + 2


@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
@settings(max_examples=200, deadline=None)
def test_bound_never_exceeds_the_best_packing(lengths):
    def best(rest, room):
        if not rest:
            return len(room)
        tried = {r: i for i, r in enumerate(room) if r >= rest[0]}
        options = [best(rest[1:], room[:i] + [r - rest[0]] + room[i + 1:]) for r, i in tried.items()]
        return min([*options, best(rest[1:], [*room, 20 - rest[0]])])

    found = packing.best_fit_decreasing(np.array(lengths), 20)[2]
    assert packing.fewest_sequences(np.array(lengths), 20) <= best(lengths, []) <= len(found)


def test_totals_follow_signed_changes(spark, scratch):
    kind = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    before = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", None, "v1", 7), (3, "b", "en", "v1", 1)], kind)
    after = spark.createDataFrame([(1, "a", "en", "v1", 6), (2, "a", None, "v1", 7), (4, "b", "en", "v2", 2)], kind)
    rollup = TokenRollup(spark, f"{scratch}/totals")
    for _ in range(2):
        rollup.commit("first", inserts(before))
    for _ in range(2):
        rollup.commit("second", changes(before, after))
    assert {tuple(r) for r in rollup.totals().collect()} == {
        ("a", "en", "v1", 1, 6), ("a", None, "v1", 1, 7), ("b", "en", "v2", 1, 2)}


def test_targets_share_by_weight_up_to_three_times_a_source(spark):
    sizes = {"a": 1000, "b": 10, "c": 300, "d": 0, None: 500}
    got = {r.source: r.target for r in source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full, rest = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, sum(sizes.values())
    while over := {s: 3 * sizes[s] for s in order if s not in full and (rest - sum(full.values())) * weight[s] / sum(
            weight[x] for x in order if x not in full) > 3 * sizes[s]}:
        full |= over
    level = (rest - sum(full.values())) / sum(weight[s] for s in order if s not in full)
    assert got == pytest.approx({s: full.get(s, level * weight[s]) for s in order})


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, "word x " * (i % 400), f"s{i % 7}" if i % 7 else None, 0, "") for i in range(1500)]
    rows += [(9999, None, "s1", 0, ""), (None, "a b", "s2", 0, "")]
    first, again = ({(r.doc_id, r.taken) for r in words_taken(df, Workspace(spark, "test")).collect()}
                    for df in (spark.createDataFrame(rows, DOCS), spark.createDataFrame(rows[::-1], DOCS).repartition(3)))
    assert first == again
    got = words_taken(spark.createDataFrame(rows, DOCS), Workspace(spark, "test")).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r["size"] for r in got)
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1])) for r in got if r.doc_id in range(1500))
    taken, target = Counter(), {}
    for r in got:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())


def test_mix_of_a_few_words(spark):
    rows = [(1, "a b c d e f", "x", 0, ""), (2, "g h i", "y", 0, ""), (3, "j", None, 0, "")]
    got = {r.doc_id: (r.taken, r.target) for r in words_taken(spark.createDataFrame(rows, DOCS), Workspace(spark, "test")).collect()}
    # Weights 1, 2, 3; the last source stops at three times its one word.
    assert got[3] == (3, 3.0) and got[1][0] == 2 and got[2][0] == 5
    assert abs(got[1][1] - 7 / 3) < 1e-9 and abs(got[2][1] - 14 / 3) < 1e-9


def test_no_documents(spark, scratch):
    empty = spark.createDataFrame([], DOCS)
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert token_store.store_tokens(spark, scratch).count() == 0
    assert words_taken(empty, Workspace(spark, "test")).count() == 0
    pieces = packing.document_pieces(empty, os.path.join(tokenizer_path(VOCABULARIES[0])))
    assert packing.pack_pieces(pieces, Workspace(spark, "test")).count() == 0
