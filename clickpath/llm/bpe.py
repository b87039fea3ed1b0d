"""Byte-pair encoding and decoding of whole texts with a public tokenizer file."""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
NEVER = 1 << 60
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes text word by word; each distinct word is merged once and remembered."""

    def __init__(self, content: str, most_words: int = 250_000, short: int = 96):
        spec = json.loads(content)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: n for n, pair in enumerate(pairs)}
        codes = np.array([self.vocabulary[a] << 32 | self.vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(codes)
        self.codes = np.append(codes[self.order], -1)
        self.merged = np.array([self.vocabulary[a + b] for a, b in pairs], np.int64)
        suffix = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.suffix = suffix
        self.inner = np.array([self.vocabulary[x] for x in self.letters], np.int64)
        self.last = np.array([self.vocabulary[x + suffix] for x in self.letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known: dict[str, tuple[bytes, str]] = {s: self._entry([i]) for s, i in self.special.items()}
        self.most_words = most_words
        self.short = short

    def _entry(self, ids: list[int]) -> tuple[bytes, str]:
        return struct.pack(f"<{len(ids)}I", *ids), " ".join([self.tokens[i] for i in ids])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair; NEVER where the pair doesn't merge or lies past the end."""
        code = np.where(right < 0, -2, left << 32 | right)
        at = np.searchsorted(self.codes[:-1], code)
        return np.where(self.codes[at] == code, self.order[np.minimum(at, len(self.order) - 1)], NEVER)

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """Ids of short words, all at once.

        A row holds one word's parts and, beside them, the ranks of adjacent parts. Each step finds
        every row's lowest rank, deletes the boundary there and looks up the neighbouring ranks
        anew; rows without a rank left are done.
        """
        lengths = np.array(list(map(len, words)))
        width = int(lengths.max())
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        parts = np.where(np.arange(width) < lengths[:, None], self.inner[raw], -1)
        parts[np.arange(len(words)), lengths - 1] = self.last[raw[np.arange(len(words)), lengths - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        found: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NEVER)
            done = best == NEVER
            for row, ids in zip(rows[done].tolist(), parts[done].tolist()):
                found[row] = [i for i in ids if i >= 0]
            go = ~done
            rows, parts, ranks, at, best = rows[go], parts[go], ranks[go], at[go], best[go]
            if not len(rows):
                break
            each = np.arange(len(rows))
            parts[each, at] = self.merged[best]
            keep = np.ones(parts.shape, bool)
            keep[each, at + 1] = False
            parts = parts[keep].reshape(len(rows), -1)
            ranks = ranks[np.delete(keep, 0, 1)].reshape(len(rows), -1)
            for side, inside in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                r, i = each[inside], side[inside]
                ranks[r, i] = self._ranks(parts[r, i], parts[r, i + 1])
        return found

    def learn(self, chunks: list[str]) -> None:
        """Merges the words of chunks that are not known yet; words of like length go together."""
        split = list(map(self.words.findall, chunks))
        raw = sorted([(w.encode("utf-8", "replace"), w) for w in set().union(*split).difference(self.known)],
                     key=lambda p: len(p[0]))
        for start in range(0, len(raw), 2000):
            part = [p for p in raw[start:start + 2000] if len(p[0]) <= self.short]
            if part:
                for (_, word), ids in zip(part, self.merge_short([b for b, _ in part])):
                    self.known[word] = self._entry(ids)
        for content, word in raw:
            if len(content) > self.short:
                letters = [self.letters[b] for b in content]
                letters[-1] += self.suffix
                self.known[word] = self._entry([self.vocabulary[p] for p in self._merge_long(letters)])
        for chunk, words in zip(chunks, split):
            if len(words) != 1:
                found = [self.known[w] for w in words]
                self.known[chunk] = b"".join([p[0] for p in found]), " ".join([p[1] for p in found])
            elif words[0] != chunk:
                self.known[chunk] = self.known[words[0]]

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same merges from a heap, as scanning costs the square of a word's length."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            other = after[at]
            if parts[at] != left or other >= len(parts) or parts[other] != right:
                continue
            parts[at], parts[other] = left + right, ""
            after[at] = after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for i in (before[at], at):
                if i >= 0 and after[i] < len(parts):
                    pair = parts[i], parts[after[i]]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], i, *pair))
        return [p for p in parts if p]

    def split(self, text: str | None) -> list[str]:
        """The chunks of a text between white space, and the special tokens that it spells out."""
        chunks: list[str] = []
        for piece in self.cut.split(text or "") if self.cut else [text or ""]:
            if piece in self.special:
                chunks.append(piece)
                continue
            plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            # str.split also parts at the separators U+001C to U+001F, which the vocabulary encodes.
            chunks += (self.words.findall if SEPARATORS.search(plain) else str.split)(plain.lower())
        return chunks

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Per text its ids as little-endian 32-bit integers and the decoded text (tokens parted by spaces)."""
        if len(self.known) > self.most_words:
            self.known = {s: self.known[s] for s in self.special}
        split = list(map(self.split, texts))
        self.learn(list(set().union(*split).difference(self.known)))
        known = self.known.__getitem__
        pairs = [list(map(known, chunks)) for chunks in split]
        return [(b"".join([p[0] for p in found]), " ".join([p[1] for p in found if p[1]])) for found in pairs]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, from the driver's disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first().value


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, token_ids, decoded)`` of every whole text; ``token_ids`` holds little-endian 32-bit ids.

    Null text counts as empty: no ids and an empty decoded text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                pairs = encoder.encode(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array([p[0] for p in pairs], pa.binary()),
                                       pa.array([p[1] for p in pairs], pa.string())], ["doc_id", "token_ids", "decoded"])

    docs = docs.select("doc_id", "text")
    schema = docs.drop("text").schema.add("token_ids", T.BinaryType()).add("decoded", T.StringType())
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, text)`` from the ``token_ids`` that ``encode_texts`` makes; null ids give null, none an empty text.

    The vocabulary drops white space and case, so words come back in lower case and tokens parted by spaces.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        for batch in batches:
            texts = [None if ids is None else " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])
                     for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    encoded = encoded.select("doc_id", "token_ids")
    return encoded.mapInArrow(decode, encoded.drop("token_ids").schema.add("text", "string"))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``encode_texts`` plus ``n_tokens`` and digests; the tokenizer file lies in ``folder`` or in TOKENIZER_DIR."""
    vocabulary = read_vocabulary(docs.sparkSession, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode_texts(docs, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "token_ids")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of its decoded text."""
    return encode_documents(read_table(spark, root, "documents")).drop("token_ids")
