"""Near duplicates, repeated passages and their building blocks against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from clubledger.llm import repeated_text, simhash
from clubledger.llm.components import connected_components
from llm.rows import corpus, odd_texts, prose, with_odd_rows


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(1, 40)), [50, 51, 52], list(range(100, 161))]


@pytest.mark.parametrize("max_bits", [3, 4, 5, 6, 7])
def test_close_fingerprints_always_share_a_posting(max_bits):
    chosen = [set(s) for s in simhash.byte_sets(max_bits)]
    assert all(any(s <= set(equal) for s in chosen) for equal in itertools.combinations(range(8), 8 - max_bits))


@pytest.mark.parametrize("list_rows", [4096, 3])
def test_close_pairs_connect_what_brute_force_connects(spark, monkeypatch, list_rows):
    monkeypatch.setattr(simhash, "LIST_ROWS", list_rows)
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:12]:  # chains of near copies, so that groups are wider than one link
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                start ^= 1 << bit
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    found = [tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 4).collect()]
    assert {tuple(sorted(p)) for p in found} <= {tuple(sorted(p)) for p in near}
    assert smallest_reachable(signed, found) == smallest_reachable(signed, near)


def test_near_copies_are_grouped_and_odd_rows_defined(spark):
    text = prose(7, 400)
    docs = with_odd_rows(spark, corpus(spark, [text, text.upper(), text + " more", prose(8, 400), *odd_texts()]))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in rows}
    found = {i: c for (i, _), c in groups.items() if i}
    assert found[1] == found[2] == found[3] == 1 and found[4] == 4
    assert found[5] == found[6] == found[7] == 5  # no words: fingerprint zero, one group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and not {2, 3, 6, 7} & set(ids) and ids.count(None) == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_or_without_ids(spark):
    same, alone, mixed = prose(50, 300), prose(51, 300), prose(52, 300)
    rows = [(None, same), (None, same), (None, same.upper()), (None, alone), (None, mixed), (7, mixed), (9, mixed),
            (7, mixed.upper()), (None, None), (None, ""), (None, " ")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").strip().lower()) for r in kept) == sorted([(0, same), (0, alone), (7, mixed), (0, "")])


def brute_force_cuts(texts, length):
    seen = {}
    for data in texts:
        for i in range(len(data) - length + 1):
            seen[data[i : i + length]] = seen.get(data[i : i + length], 0) + 1
    for data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        yield len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)


@pytest.mark.parametrize("shard_kinds", [4096, 2])
def test_repeated_strings_are_cut_as_by_brute_force(spark, monkeypatch, shard_kinds):
    monkeypatch.setattr(repeated_text, "SHARD_KINDS", shard_kinds)
    passage = prose(20, 90)
    texts = [prose(i, 40) + passage[i : 480 + i % 7] + prose(i + 50, 30) for i in range(12)]
    texts += [None, "", "abc" * 300, prose(3, 200), prose(3, 200), "é" * 260 + passage[:420]]
    docs = corpus(spark, texts)
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_text.remove_repeated_text(docs, 200).collect()}
    want = brute_force_cuts([(t or "").encode() for t in texts], 200)
    assert [(*found[i][:3], bytes(found[i][3])) for i in range(1, len(texts) + 1)] == list(want)


def test_repeated_text_keeps_every_odd_row(spark):
    docs = with_odd_rows(spark, corpus(spark, [prose(5, 100), *odd_texts()]))
    assert repeated_text.remove_repeated_text(docs).count() == docs.count()
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def test_suffix_ranks_tell_equal_prefixes():
    text = np.frombuffer(b"abracadabra" * 3 + b"xyz" * 5, np.uint8)
    data = text.tobytes()
    ranks = repeated_text.suffix_ranks(text, 12)
    for i, j in itertools.combinations(range(len(data) - 12), 2):
        a, b = data[i : i + 12], data[j : j + 12]
        assert (ranks[i] == ranks[j]) == (a == b) and (ranks[i] < ranks[j]) == (a < b)
