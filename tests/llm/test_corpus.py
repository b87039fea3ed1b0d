"""Mixing, encoding, neighbour search and page text; all rows are made up for these tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from clickpath.llm import bpe, mixing, neighbours
from clickpath.llm.html_text import page_text


def test_mix_meets_targets_and_repeats_at_most_thrice(spark):
    rows = [(i, " ".join(["w"] * (5 + i % 90)), ["b", "a", None, "tiny"][min(i % 4, 3) if i != 3 else 3] if i % 4 != 3 or i == 3 else "a", 7)
            for i in range(400)] + [(500, None, "a", 7), (501, "", "empty", 7), (None, "x y", None, 7), (1, "w " * 6, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mixed_documents(docs).collect()
    assert len(found) == len(rows) and sum(r["size"] for r in found) == sum(len((r[1] or "").split()) for r in rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    by_target: dict[tuple, int] = {}
    for r in found:
        by_target[r.source_size, r.target] = by_target.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(taken - target) <= 2 and target <= 3 * size for (size, target), taken in by_target.items())
    assert sum(t for _, t in by_target) == pytest.approx(sum(r["size"] for r in found))
    again = mixing.mixed_documents(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mixing.draw_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_blocks_of_the_mix_hold_the_words_taken(spark):
    # Every word names its document and place; document 3 has copies, document 4 is longer than many blocks.
    sizes = {1: 30, 2: 45, 3: 13, 4: 900, 5: 70, 6: 1, 7: 64}
    texts = {i: "\n ".join(f"{i}:{k}" for k in range(n)) for i, n in sizes.items()}
    rows = [(i, t, ["a", None, "b"][i % 3]) for i, t in texts.items()] + [(3, texts[3], "a")] * 20 + [(8, None, "a"), (9, " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = mixing.mixed_blocks(docs, block_words=32).collect()
    assert len({b.slot for b in blocks}) == len(blocks) and all(0 < len(b.text.split()) <= 33 for b in blocks)
    found: dict[str, int] = {}
    for b in blocks:
        for part in b.text.split("\n\n"):
            doc, first = map(int, part.split()[0].split(":"))
            assert part.split() == [f"{doc}:{first + k}" for k in range(len(part.split()))] and b.source == ["a", None, "b"][doc % 3]
            found[doc] = found.get(doc, 0) + len(part.split())
    _, pieces = mixing.mix_schedule(mixing.distinct_rows(mixing.document_sizes(docs)), 32)
    ids = {r.row: r.doc_id for r in mixing.document_sizes(docs).collect()}
    want: dict[int, int] = {}
    for p in pieces.collect():
        want[ids[p.row]] = want.get(ids[p.row], 0) + p.words
    assert found == want and mixing.mixed_blocks(docs.limit(0)).count() == 0


def test_drawn_documents_hold_the_words_taken(spark):
    rows = [(i, "\n".join(f"{i}:{k}" for k in range(100 + i)), "abc"[i % 3]) for i in range(9)] + [(9, None, "a"), (1, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want, drawn, whole = {}, {}, {(r[0], r[1]) for r in rows}
    for r in mixing.mixed_documents(docs).collect():
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    parts = mixing.draw_documents(docs).collect()
    for r in parts:
        drawn[r.doc_id] = drawn.get(r.doc_id, 0) + len(r.text.split())
        assert any(r.doc_id == i and (text or "").startswith(r.text) for i, text in whole)
    assert drawn == {i: n for i, n in want.items() if n}
    assert 1 <= sum((r.doc_id, r.text) not in whole for r in parts) <= 3


def test_mix_of_very_large_sources(spark):
    sizes = spark.createDataFrame([(i, "ab"[i % 2], 10**15 + i) for i in range(8)], "row long, source string, size long")
    targets, pieces = mixing.mix_schedule(sizes, block_words=10**12)
    taken = {r.source: r.words for r in pieces.groupBy("source").agg({"words": "sum"}).withColumnRenamed("sum(words)", "words").collect()}
    assert taken == {r.source: pytest.approx(r.target, abs=2) for r in targets.collect()} and len(taken) == 2


def test_drawn_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "w " * 9, "a", f"k{i}") for i in range(5)], "doc_id long, text string, source string, drawn_row string")
    assert {r.drawn_row for r in mixing.draw_documents(docs).collect()} <= {f"k{i}" for i in range(5)}


def test_unclosed_elements_cost_no_more_each():
    start = time.process_time()
    assert len(page_text("<b>x <i>y</z> " * 40_000).split()) == 80_000
    assert time.process_time() - start < 20


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    known = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    texts = [None, "", "  ", "Hello, WORLD's 42!", "a<|endoftext|>b", "ΟΔΟΣ É é ß İ 日本 👍🏽", "x" * 3000, "ab" * 60, "a\x1cb c d", "don't we'll"]
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        want = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == known.decode(want, skip_special_tokens=False)


def test_stored_ids_decode_as_the_tokenizers_library_decodes_them(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    known, vocabulary = tokenizers.Tokenizer.from_file(path), bpe.read_vocabulary(spark, path)
    docs = spark.createDataFrame([(1, "Hello, WORLD's 42! 日本"), (2, "a<|endoftext|>b"), (3, None), (4, "")], "doc_id long, text string")
    encoded = bpe.encode_texts(docs, vocabulary).select("doc_id", "token_ids")
    found = {r.doc_id: r.text for r in bpe.decode_ids(encoded, vocabulary).collect()}
    ids = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()}
    assert found == {i: known.decode(x, skip_special_tokens=False) for i, x in ids.items()} and len(found[1]) > 20
    assert bpe.decode_ids(encoded.limit(0), vocabulary).count() == 0


def test_neighbours_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 32)) + 3 * rng.normal(size=(6, 32))[np.arange(600) % 6]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    x[500:520] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 32), (702, [float("nan")] * 32), (703, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits, exact = 0, x.astype(np.float64)
    for q, got in found.items():
        score = (exact * exact[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        assert [s for _, s in got] == pytest.approx([score[i] for i, _ in got]) and len(got) == 20
        hits += len(set(want) & {i for i, _ in got})
    assert len(found) == 30 and hits >= 0.95 * 600
    assert [i for i, _ in found[0]] == list(range(500, 520))


def test_neighbours_of_uneven_length_and_of_small_tables(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 32)) + 3 * rng.normal(size=(6, 32))[np.arange(3000) % 6]
    x = x / np.linalg.norm(x, axis=1, keepdims=True) * np.where(np.arange(3000) % 6 == 5, 8, 1)[:, None]
    for n, step, share in ((3000, 100, 0.95), (15, 1, 1)):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:n])], "vec_id long, embedding array<double>")
        found: dict[int, set] = {}
        for r in neighbours.nearest_neighbours(vectors.where(f"vec_id % {step} = 0"), vectors).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        want = {q: set([i for i in np.argsort(-(x[:n] @ x[q])).tolist() if i != q][:20]) for q in range(0, n, step)}
        assert sum(len(want[q] & found.get(q, set())) for q in want) >= share * sum(map(len, want.values()))


def test_neighbours_among_vectors_of_mixed_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0]), (4, [1.0]), (5, [1.0, 2.0, 3.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(1, 2, 0.5), (1, 3, 0), (2, 3, 1), (2, 1, 0.5), (3, 2, 1), (3, 1, 0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_scan_loses_nothing_in_a_tight_cluster():
    rng = np.random.default_rng(4)
    x = rng.normal(size=64) + 0.05 * rng.normal(size=(500, 64))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    for q, found in zip(x[:100], neighbours.scan(x[:100], x, 20)):
        assert len(set(np.argsort(-(x @ q))[:20]) & set(found)) >= 19


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>Hi <b>there</b>,you<p>Two<br>lines", "Hi there,you\n\nTwo\nlines"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>end", "- a\n- b\n  3. c\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
    ("a<div hidden>no<p>no</div><span style='display: none'>no</span><!-- no --><script>'</p>'</script>b", "ab"),
    ("<head><title>x</title><p>text", "text"), ("<html><head><meta charset=utf-8>\n<title>x</title>\nloose <b>text</b>", "loose text"),
    ("<head><template><p>no</p></template><style>p {}</style></head>text", "text"),
    ('<p title="a hidden gem">shown</p><p HIDDEN>no</p><p data-style="display:none">too', "shown\n\ntoo"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>", "x=2"),
    ("a<svg><title>no</title><defs><text>no</text></defs>no<path d='M0 0'/><g><text>b</text><text>c</text></g></svg> d", "a b c d"),
    ("<p>Say<textarea>x &lt;\n  y</textarea><select><option>one<option>two</select>", "Say\nx <\n  y\none\ntwo"),
    ("<dialog>no</dialog><dialog open>yes</dialog><xmp><b>&amp;</xmp>", "yes\n\n<b>&amp;"),
    ('<a href="x"">link one</a> text <a href="y">two</a>', "link one text two"), ("<p title=it's>Hello</p><p>don't</p>", "Hello\n\ndon't"),
    ('<img alt = "a > b" src=x>shown<i class=\'>\'>too</i>', "showntoo"),
    ("<ul><li><p>one</p><p>two</p><li> <div>three</div></li><li></li><li>four</ul>", "- one\n\n  two\n\n- three\n- \n- four"),
    ("<pre>x\n  y</pre>", "x\n  y"), ("</p></b><td>loose", "loose"), ("<div>" * 5000 + "deep", "deep")])
def test_page_text(page, text):
    assert page_text(page) == text
