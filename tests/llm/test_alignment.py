"""Token alignment against a brute-force version over the tokenizers' own libraries; all texts are made up."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from clickpath.llm import alignment
from clickpath.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(pieces: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    at, found = 0, []
    for i, piece in pieces:
        found.append((i, at, at + len(piece)))
        at += len(piece)
    return found


def brute_force(texts: list[str | None]) -> list[tuple]:
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = {x: b for b, x in enumerate(byte_letters())}
    rows = []
    for text in texts:
        a = [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or {b"".join(p for _, p in side) for side in (a, b)} != {b" " + text.encode()}:
            rows.append((0, 0, 0, [], ""))
            continue
        a, b = spans(a), spans(b)
        common = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if low <= s < high) for side in (a, b))
                           for low, high in zip([0, *common], common))]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        rows.append((len(a), len(b), len(common), links, hashlib.sha256(groups[0].encode()).hexdigest()))
    counts = Counter(link for row in rows for link in set(row[3]))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, n_groups, links, digest in rows]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    letters = ["the ", "ing", "tion ", "é", "日本", " ", "\n", "\t", "\n\n  ", "don't", "🙂", "12,5", " ", "<s>", "<|endoftext|>", "\x1c", "x" * 30]
    mixed = ["".join(rng.choices(letters, k=rng.randrange(1, 150))) for _ in range(60)]
    return [None, "", " ", "  \n", "a", "▁ changed by one tokenizer", "same words", "same words", "z" * 500, *mixed]


# A size of 7 characters makes every text a long one, joined over three levels; 1 frequent link leaves the rest to the join.
@pytest.mark.parametrize(("size", "frequent"), [(1 << 16, 1 << 19), (7, 1), (60, 40)])
def test_alignment_equals_brute_force(spark, texts, size, frequent):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, row int, link string")
    found = alignment.align_tokens(docs, size=size, frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, *row) for i, row in enumerate(brute_force(texts))]


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, "three " * 20)], "doc_id long, text string")
    found = alignment.align_tokens(docs, size=50).collect()
    assert sorted((r.doc_id or 0, r.count_sum // r.n_links) for r in found) == [(0, 3), (1, 3), (1, 3), (2, 1)]
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_joining_fragments_is_associative():
    aligner = alignment.Aligner(open(os.path.join(FOLDER, alignment.BYTE_LEVEL), encoding="utf-8").read(),
                                open(os.path.join(FOLDER, alignment.PIECES), "rb").read())
    text = "no spaces,but some—marks\nand lines; antidisestablishmentarianism" * 3
    (a, b), = aligner.encode([" " + text], [text])
    a, b = aligner.tokens(a, b)
    whole = alignment._to_row(aligner.fragment(a, b, True))
    rng = random.Random(1)
    for _ in range(30):
        cuts = [sorted(rng.sample(range(len(side.ids) + 1), 2)) for side in (a, b)]
        x, y, z = (aligner.fragment(*(side.part(*ends[k:k + 2]) for side, ends in zip((a, b), [[0, *c, 10**6] for c in cuts])), k == 0)
                   for k in range(3))
        assert alignment._to_row(aligner.join(aligner.join(x, y), z)) == alignment._to_row(aligner.join(x, aligner.join(y, z))) == whole
