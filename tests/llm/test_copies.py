"""Near duplicates, repeated passages, fingerprints and components against brute force; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickpath.llm import components, fingerprints, near_dedup, substring_dedup

SCHEMA = "doc_id long, text string, component_id string, class int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def shingles(text: str | None) -> set:
    found = (text or "").lower().split()
    return set(zip(*[found[i:] for i in range(5)])) if len(found) >= 5 else {tuple(found)} if found else set()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng, found = random.Random(5), {}
    for group in range(6):
        base = words(group, 120)
        for i in range(12):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(10**6)
            found[len(found)] = " ".join(copy)
    found |= {200: None, 201: "", 202: "  \n", 203: "one two", 204: "ONE  two", 205: "one three", 206: " ".join(words(9, 20_000))}
    return found


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(0, texts[0], "x", 1), (None, "no id", "x", 1)], SCHEMA)
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values())) + 1
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_members_of_a_table_that_miss_its_head_are_compared(spark):
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(1, 1 << 63, 200, dtype=np.uint64))
    sets = {0: base}
    for i in range(1, 200):
        own = rng.integers(1, 1 << 63, rng.integers(0, 60), dtype=np.uint64)
        parent = sets[int(rng.integers(i))]
        sets[i] = np.unique(np.concatenate([rng.choice(parent, len(parent) - len(own), replace=False), own]))
    similar = {(i, j) for i in sets for j in sets if 0 < i < j
               and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    packed = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in sets.items()], "class long, shingles binary")
    pairs = spark.createDataFrame([(0, i) for i in sets if i], "left long, right long")
    groups = components.connected_components(near_dedup.confirm_pairs(pairs, packed))
    group = {i: i for i in sets} | {r["class"]: r.component for r in groups.collect()}
    between = {tuple(sorted((group[i], group[j]))) for i, j in similar if group[i] != group[j]}
    found = near_dedup.links_between_groups(pairs, groups, packed).collect()
    assert len(between) > 20 and sorted(tuple(sorted(r)) for r in found) == sorted(between)
    one = spark.createDataFrame([(i, 1) for i in sets], "class long, component long")
    assert near_dedup.links_between_groups(pairs, one, packed).count() == 0


def test_long_paths_are_one_component(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "left long, right long")
    found = {r["class"]: r.component for r in components.connected_components(pairs).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passage_goes_from_later_documents_only(spark):
    passage = ". ".join(" ".join(words(50 + i, 9)) for i in range(7)) + "."
    clean = ". ".join(" ".join(words(90 + i, 9)) for i in range(7)) + "."
    docs = spark.createDataFrame([
        (1, "Start of one. " + passage + " End of one.", 0), (2, "Other start here " + passage + " other end.", 0),
        (3, clean, 0), (4, None, 0), (5, "", 0), (None, passage, 0), (6, clean[:40] + " " + " ".join(words(7, 30)), 0)],
        "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert rows[1].removed_words == 0 and rows[1].text.startswith("Start of one. ")
    assert rows[2].removed_words >= 45 and rows[2].text.startswith("Other start") and rows[2].text.endswith("other end.")
    assert [rows[i].removed_words for i in (3, 4, 5, 6, None)] == [0] * 5
    assert rows[3].text == clean and rows[4].text is None and rows[5].text == "" and rows[None].text == passage
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passage_without_punctuation_is_found_in_any_context(spark):
    few, rows = words(1, 3), []
    for i in range(60):
        passage = " ".join(words(1000 + i, 51) if i % 2 else random.Random(i).choices(few, k=51))
        rows += [(2 * i + k, " ".join(words(5000 + 2 * i + k, 40 + k)) + f" {passage} " + " ".join(words(8000 + 2 * i + k, 30))) for k in (0, 1)]
    rows.append((500, "again " * 90))
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(1, 120, 2) if found[i].removed_words < 20] == []
    assert [i for i in range(2, 120, 4) if found[i].removed_words] == []
    assert 20 <= len(found[500].text.split()) < 40


def test_copies_lose_their_last_sentences_too(spark):
    text = " ".join(" ".join(words(300 + i, n)) + "." for i, n in enumerate((10, 10, 10, 3)))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "Own words first. " + text)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(docs).collect()} == {1: text, 2: "", 3: "Own words first."}
    assert [r.doc_id for r in substring_dedup.keep_new_text(docs).orderBy("doc_id").collect()] == [1, 3]


def test_fingerprints_estimate_and_merge(spark, texts):
    both = spark.createDataFrame([(texts[0], texts[3]), (texts[0], texts[20]), (texts[206], texts[206] + " more words"),
                                  (None, ""), (None, texts[0]), ("one two", "ONE two")], "a string, b string")
    sketched = fingerprints.with_sketch(fingerprints.with_sketch(both, "a", "x"), "b", "y")
    from pyspark.sql import functions as F
    x, y = F.col("x"), F.col("y")
    for r in sketched.select("a", "b", fingerprints.resemblance(x, y).alias("near"), fingerprints.containment(x, y).alias("within"),
                             fingerprints.distinct_shingles(x).alias("n"), "x").collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.15)
        assert r.within == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=0.2)
        assert r.n == pytest.approx(len(a), rel=0.3) and len(r.x) == min(len(a), fingerprints.SIZE)


def test_shortened_documents_keep_columns_of_any_name(spark):
    text = " ".join(" ".join(words(700 + i, 10)) + "." for i in range(6))
    docs = spark.createDataFrame([(1, "a", text, 5, 0), (2, "b", "Own. " + text, 7, 0)], "n_words int, later_id string, text string, doc_id int, n_chars int")
    kept = substring_dedup.keep_new_text(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a", text, 5, 0), (2, "b", "Own.", 7, 4)]
