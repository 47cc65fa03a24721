"""Exact copies, near copies, passages and fingerprints against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_triage.llm.exact_dedup import CountingQuotientFilter, exact_copies
from telemetry_triage.llm.fingerprints import compare_with_edits, fingerprint_documents, paragraph_sums
from telemetry_triage.llm.near_dedup import (confirmed, link_crowded, near_copies, pairs_by_rare_shingles, shingle_hashes,
                                             signatures)
from telemetry_triage.llm.passages import cut_positions, repeated_spans
from telemetry_triage.llm.staging import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, digest string, component string"


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdehimnorst", k=rng.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "Same Text"), (4, "same tEXT"), (5, "Ähnlich"), (6, "ähnlich"), (7, "　 "),
       (None, "same text"), (9, prose(9, 30_000)), (9, prose(9, 30_000)), (None, None)]


def test_exact_copies_match_grouping_in_python(spark):
    groups: dict[bytes, list] = {}
    for i, text in ODD:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = sorted(((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(body).hexdigest())
                   for body, ids in groups.items() for i in ids), key=str)
    got = exact_copies(table(spark, ODD), Workspace(spark, "test")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 1 << 64, 3000, np.uint64)[rng.integers(0, 3000, 9000)]
    parts = [CountingQuotientFilter.of(p, np.ones(len(p), np.int64), 8) for p in np.array_split(marks, 3)]
    merged = parts[0].merge(parts[1]).merge(parts[2])
    values, counts = np.unique(marks, return_counts=True)
    assert (merged.fingerprints() == values).all() and (merged.counts == counts).all()


def components_by_hand(rows):
    """All pairs of shingle sets, linked at a similarity of 0.8."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    of = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = {i: low if c == high else c for i, c in of.items()}
    return of, {i: len(s) for i, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    for base in range(12):
        words = prose(base, rng.randint(3, 200)).split()
        for copy in range(rng.choice([1, 2, 12])):
            edited = [w if rng.random() > 0.012 * (copy % 5) else "edited" for w in words]
            rows.append((len(rows), " ".join(edited).upper() if copy % 2 else "\n".join(edited)))
    rows += [(1000, None), (1001, ""), (1002, "two words"), (1003, "Two\twords"), (1004, prose(1, 30_000))]
    component, size = components_by_hand(rows)
    got = near_copies(table(spark, rows), Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (component[i], size[i]) for i in component}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_link_in_a_crowd_of_almost_similar_texts_is_found(spark):
    def text(seed, edits):  # each edit changes four runs of one made-up template
        words = prose(70, 400).split()
        for k in random.Random(seed).sample(range(0, 400, 4), edits):
            words[k + 2] = f"w{seed}x{k}"
        return words

    rows = [(i, text(i, 14)) for i in range(1500)]
    rows += [(5000, text(5000, 14)), (5001, text(5000, 14))]
    for k in range(3, 400, 40):  # ten more edits on one side leave the two above 0.8
        rows[-1][1][k] = f"other{k}"
    rows = [(i, " ".join(t)) for i, t in rows]
    sets = spark.createDataFrame([(i, i, shingle_hashes(t).view(np.int64).tolist()) for i, t in rows],
                                 "node long, component long, shingles array<long>")
    pairs = pairs_by_rare_shingles(sets, Workspace(spark, "test"))
    assert {tuple(r) for r in confirmed(pairs, sets).collect()} == {(5000, 5001)}
    assert pairs.count() < len(rows)
    # Neighbours in the orders are left out here: the crowd is linked by its rare runs alone.
    signed = signatures(table(spark, rows)).select(F.col("doc_id").alias("node"), "signature", F.col("doc_id").alias("component"))
    linked = link_crowded(table(spark, rows), signed, Workspace(spark, "test"), 0)
    assert [tuple(r) for r in linked.where("node != component").select("node", "component").collect()] == [(5001, 5000)]


def test_repeated_passages_are_found_and_clean_texts_left_alone(spark):
    passage = prose(99, 60)
    rows = [(i, f"{prose(i, 40 + i)} {passage} {prose(100 + i, 80)}") for i in range(20)]
    rows += [(i, prose(i, 200) + "\nAll rights reserved.") for i in range(200, 260)]
    rows += [(300, None), (301, ""), (302, prose(302, 5) + " " + "a" * 5000), (None, passage)]
    found = repeated_spans(table(spark, rows), Workspace(spark, "test")).collect()
    assert {r.doc_id for r in found} == set(range(20))
    assert {r.doc_id for r in found if not r.repeated} == {0}
    for r in found:  # a span may go on for a few letters that happen to be the same in another text
        span = dict(rows)[r.doc_id].encode()[r.begin:r.end].decode()
        assert any(span in text for i, text in rows[:20] if i != r.doc_id)


def test_a_shared_phrase_leaves_copied_texts_in_their_first_document(spark):
    phrase, earlier, copied, more = prose(50, 12), prose(51, 60), prose(52, 150), prose(53, 150)
    rows = [(1, f"{prose(1, 50)} {phrase} {prose(2, 50)} {earlier} {prose(3, 50)}")]
    rows += [(i, f"{copied} {phrase} {more} {earlier} {copied[::-1]}") for i in (2, 3)]
    found = repeated_spans(table(spark, rows), Workspace(spark, "test")).collect()
    text = rows[1][1]
    repeated = {i: "".join(text[r.begin:r.end] for r in sorted(found, key=lambda r: r.begin) if r.doc_id == i and r.repeated)
                for i in (2, 3)}
    assert repeated[3] == text  # ASCII, so bytes are letters
    assert len(earlier) / 2 < len(repeated[2]) < len(earlier) + 40 and repeated[2][40:-40] in earlier
    assert all(r.repeated == (r.doc_id != r.first_doc_id) for r in found)


def test_cuts_do_not_move_with_inserted_text():
    data = prose(5, 3000).encode()
    plain, moved = cut_positions(data), cut_positions(b"inserted " + data)
    assert plain[-1] == len(data) and len({e + 9 for e in plain} & set(moved)) > 0.98 * len(plain)


def test_fingerprints_ignore_the_order_of_paragraphs_and_add_up(spark):
    one, two = prose(1, 50), prose(2, 70)
    rows = [(1, f"{one}\n{two}"), (2, f"{two}\n{one}"), (3, one), (4, two), (5, f"{one}\n{two} more")]
    sums = {r.doc_id: r for r in paragraph_sums(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert (sums[1].exact, sums[1].lanes) == (sums[2].exact, sums[2].lanes) != (sums[5].exact, sums[5].lanes)
    assert [(a + b) % 2**32 for a, b in zip(sums[3].exact, sums[4].exact)] == sums[1].exact
    assert [a + b for a, b in zip(sums[3].lanes, sums[4].lanes)] == sums[1].lanes


def test_edits_are_compared(spark):
    rows = [(1, prose(1, 300)), (2, prose(2, 300)), (5, None), (7, prose(1, 300)), (9, "ä😀x"), (None, "first")]
    texts = {i if i is not None else -1: t or "" for i, t in rows}
    order = sorted(texts)
    got = {r.doc_id if r.doc_id is not None else -1: r
           for r in compare_with_edits(table(spark, rows), Workspace(spark, "test")).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        k = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - k] + texts[after][:k]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1].fingerprint == got[7].fingerprint != got[2].fingerprint
    assert got[1].near_edited > 0.5 > got[1].near_next and got[5].near_edited == 1.0


@pytest.mark.parametrize("stored", [False, True])
def test_every_row_is_fingerprinted_even_without_its_own_id(spark, scratch, stored):
    rows = [(4, prose(1, 90)), (None, prose(2, 80)), (4, prose(3, 70)), (None, prose(4, 60)), (4, prose(1, 90)), (2, None)]
    if stored:
        table(spark, rows).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
        found = fingerprint_documents(spark, scratch)
    else:
        found = compare_with_edits(table(spark, rows), Workspace(spark, "test"))
    ordered, want = sorted(((i, t or "") for i, t in rows), key=lambda r: -1 if r[0] is None else r[0]), []
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        k = len(text) // 4
        want.append((i, len(text), hashlib.sha256((text[:len(text) - k] + after[:k]).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("job", [exact_copies, near_copies, repeated_spans, compare_with_edits])
def test_no_rows_give_no_rows(spark, job):
    assert job(table(spark, []), Workspace(spark, "test")).count() == 0
