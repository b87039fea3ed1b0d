"""Periodic runs and close fingerprints against brute force; all texts are made up."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from clickpath.llm import joins, periodic_runs, simhash


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            smallest = not any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, q))
            if end > start and len(stretch) >= max(6, 4 * q) and smallest:
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(150):
        words: list[int] = []
        while len(words) < rng.randrange(1, 120):
            part = [rng.randrange(1 + seed) for _ in range(rng.randrange(1, 12))]
            words += part * rng.randrange(1, 7) + part[:rng.randrange(len(part))]
        assert list(map(tuple, periodic_runs.find_runs(np.array(words)).tolist())) == runs_by_hand(words), words


def test_collapsed_documents(spark):
    long = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "a b", "Go go " * 5, "x " * 7 + "end", "p q r " * 4 + "p q", "a " * 6 + "b " * 6 + "c", " ".join(long * 5)]
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, "x " * 9, 1), (4, "Go go " * 5, 1)],
                                 "doc_id int, text string, runs int")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 2 and rows[9].text == "x" and rows[10] == rows[4]
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        runs = [(0, 15000, 3000)] if row.doc_id == 8 else runs_by_hand(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best
    summary = periodic_runs.summarize_runs(docs).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summary[:5:4]] == [(0, None, None, None, None), (1, 0, 10, 2, 5000)]
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0


def print_by_hand(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints: dict) -> dict:
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            for j, b in prints.items():
                if i < j and ((a ^ b) % 2**64).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    return group


# With 2 prints compared at most, crowded tables take the way by changed bits.
@pytest.mark.parametrize("most_compared", [20_000, 2])
def test_close_documents_equal_brute_force(spark, most_compared):
    rng, texts = random.Random(2), {0: None, 1: "", 2: "ONE two", 3: "one  Two", 4: "Été one two three four"}
    for _ in range(6):
        base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(150)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(10**6)
            texts[len(texts)] = " ".join(copy)
    prints = {i: print_by_hand(t) for i, t in texts.items()}
    group = groups_by_hand(prints)
    assert 10 < len(set(group.values())) < len(texts) - 20
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (2, "one two", "x"), (None, "one two", "x"), (None, "only one", "x")],
                                 "doc_id int, text string, print string")
    rows = simhash.close_documents(docs, most_compared).collect()
    known = {(i, f"{prints[i]:016x}", group[i]) for i in texts}
    assert len(rows) == len(texts) + 3 and set(map(tuple, rows)) == known | {
        (None, f"{prints[2]:016x}", 2), (None, f"{print_by_hand('only one'):016x}", None)}
    assert simhash.close_documents(docs.limit(0)).count() == 0


def test_every_close_pair_shares_a_table():
    rng = random.Random(3)
    for _ in range(3000):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(bits & change == 0 for bits in simhash._tables())


def test_spanning_links_connect_what_pairs_connect():
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = list({simhash._signed(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9)))) for _ in range(250)})
    links = simhash.spanning_links(np.array(prints))
    by_links = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            by_links[a] = by_links[b] = min(by_links[a], by_links[b])
    by_pairs = groups_by_hand({p: p for p in prints})
    assert len(links) < len(prints) and all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    assert len(set(by_links.values())) == len(set(by_pairs.values()))


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 50 + [2] * 3 + [3, None, 9])], "key int, i int")
    table = spark.createDataFrame([(1, 50, "a"), (2, 3, "b"), (3, 1, "c")], "key int, n long, name string")
    found = {r.i: r.name for r in joins.join_counted(rows, table, ["key"], most=2).collect()}
    assert found == {**{i: "a" for i in range(50)}, 50: "b", 51: "b", 52: "b", 53: "c", 54: None, 55: None}
