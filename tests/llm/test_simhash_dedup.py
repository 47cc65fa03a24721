"""Similarity fingerprints and their links against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from telemetry_triage.llm import simhash_dedup
from telemetry_triage.llm.components import smallest_reachable
from telemetry_triage.llm.simhash_dedup import join_tries, link_by_fingerprint, linked_fingerprints
from telemetry_triage.llm.staging import Workspace


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components_by_hand(values):
    of = {v: v for v in values}
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2 and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = {v: low if c == high else c for v, c in of.items()}
    return of


def crowded_values(seed, count):
    """Made-up fingerprints, most of them a few bits away from others."""
    rng, values = random.Random(seed), [0, (1 << 64) - 1]
    while len(values) < count:
        v = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            v ^= 1 << rng.randrange(64)
        values.append(v)
    return sorted(set(values))


@pytest.mark.parametrize("seed", range(5))
def test_a_trie_joined_with_itself_gives_all_alike_pairs_once(seed, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "WALKED_PAIRS", 50)
    values = crowded_values(seed, 600)
    found = [(int(min(p)), int(max(p))) for a, b in join_tries(np.array(values, np.uint64), np.array([[0, len(values)] * 2]))
             for p in zip(a, b)]
    assert sorted(found) == [(i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 2]


@pytest.mark.parametrize("limit", [1 << 17, 20])
def test_links_connect_what_all_pairs_do_also_below_crowded_nodes(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash_dedup, "NODE_LIMIT", limit)
    values = crowded_values(9, 900)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    work = Workspace(spark, "test")
    got: dict[int, set] = {}
    for r in smallest_reachable(linked_fingerprints(nodes, work), work).collect():
        got.setdefault(r.component, {r.component}).add(r.node)
    want: dict[int, set] = {}
    for v, c in components_by_hand(values).items():
        want.setdefault(c, set()).add(signed[values.index(v)])
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_documents_are_linked_by_their_fingerprints(spark):
    rng, rows = random.Random(4), [(1, None), (2, ""), (3, " \n"), (4, "Two Words"), (5, "two\twords"), (6, "Ä ä ß"), (None, "two words")]
    for i in range(10, 90, 4):
        words = ["".join(rng.choices("abcde", k=4)) for _ in range(rng.choice([5, 60, 900]))]
        rows += [(i, " ".join(words)), (i + 1, "  ".join(words).upper()), (i + 2, " ".join(words[:-1])), (i + 2, " ".join(words) + " end")]
    rows.append((99, " ".join(f"w{i % 5000}" for i in range(70_000))))
    by_hand = {t: fingerprint_by_hand(t) for _, t in rows}
    component = components_by_hand(sorted(set(by_hand.values())))
    smallest: dict[int, int] = {}
    for i, t in rows:
        if i is not None:
            smallest[component[by_hand[t]]] = min(i, smallest.get(component[by_hand[t]], i))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = link_by_fingerprint(docs, Workspace(spark, "test"))
    want = [(i, f"{by_hand[t]:016x}", smallest[component[by_hand[t]]]) for i, t in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert link_by_fingerprint(docs.where(F.lit(False)), Workspace(spark, "test")).count() == 0
