"""Aligns the tokens that two public tokenizers make of the same text, and counts which tokens meet.

Both tokenizers cut a space followed by the text. Where tokens of both end at the same byte, the text
falls into groups. Two tokens are linked where their bytes overlap.

Very long documents are cut into ranges that different tasks encode. A range yields a ``Fragment``: the
tokens before its first common end, the groups it closes, and the tokens after its last common end.
Joining neighbouring fragments is associative, so Spark joins them in a tree of small groups.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.bpe import byte_letters, read_vocabulary
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places where no token reaches across, whatever the text around them.
BYTE_LEVEL_CUT, PIECE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])"), re.compile(r"(?<=[^ ])(?= [^ ])")
RANGE = 1 << 16
FAN_IN = 16
FREQUENT = 1 << 19
COUNTED_AT_ONCE = 1 << 21


class Tokens(NamedTuple):
    """Token ids in order, and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray

    def part(self, start: int, end: int) -> Tokens:
        return Tokens(self.ids[start:end], self.ends[start:end])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NONE = Tokens(np.empty(0, np.int64), np.empty(0, np.int64))


class Fragment(NamedTuple):
    """What is known of a byte range; without a common end (``shut``) all its tokens are in the heads."""

    shut: bool
    first_head: Tokens
    second_head: Tokens
    groups: bytes
    n_groups: int
    links: np.ndarray
    first_tail: Tokens
    second_tail: Tokens


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        letters = {letter: value for value, letter in enumerate(byte_letters())}
        ranks = {bytes([letters[x] for x in token]): i for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, b))) for b in (self.first_bytes, self.second_bytes))
        most = max(len(self.first_bytes), len(self.second_bytes))
        self.width = len(str(most - 1)) + 1
        self.digits = np.array([str(i).encode() for i in range(most)], f"S{self.width}").view(np.uint8).reshape(most, -1)
        self.n_digits = (self.digits != 0).sum(1)

    def encode(self, first: list[str], second: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text by both tokenizers, or None where the tokens' bytes aren't those of the text.

        ``first`` texts start with the space that the second tokenizer adds by itself.
        """
        found = []
        for a, b, text in zip(first, self.second.encode(second, num_threads=1), second):
            ids = self.first.encode_to_numpy(a, disallowed_special=())
            same = (b"".join(map(self.first_bytes.__getitem__, ids.tolist())) == a.encode()
                    and b"".join(map(self.second_bytes.__getitem__, b)) == (b" " + text.encode() if text else b""))
            found.append((ids.astype(np.int64), np.array(b, np.int64)) if same else None)
        return found

    def tokens(self, first: np.ndarray, second: np.ndarray, first_start: int = 0, second_start: int = 0) -> tuple[Tokens, Tokens]:
        return (Tokens(first, first_start + np.cumsum(self.first_sizes[first])),
                Tokens(second, second_start + np.cumsum(self.second_sizes[second])))

    def close(self, a: Tokens, b: Tokens) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Groups of tokens that start and end at common bytes.

        Returns their ids as text (``a1,a2|b1;`` for each group), the links in order of the first
        tokens, and for each first token whether it ends a group and how many links it has.
        """
        meets = np.searchsorted(b.ends, a.ends)
        shut = b.ends[meets] == a.ends
        earliest = np.concatenate([[0], meets[:-1] + shut[:-1]])[:len(meets)]
        n = meets - earliest + 1
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - earliest, n)
        links = np.repeat(a.ids, n) * len(self.second_bytes) + b.ids[places]
        last_a = np.flatnonzero(shut)
        last_b = meets[last_a]
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        at_a = np.arange(len(a.ids)) + np.repeat(last_b + 1 - size_b, size_a)
        at_b = np.arange(len(b.ids)) + np.repeat(last_a + 1, size_b)
        cells = np.empty((len(a.ids) + len(b.ids), self.width), np.uint8)
        cells[at_a], cells[at_b] = self.digits[a.ids], self.digits[b.ids]
        cells[:, -1] = ord(",")
        cells[at_a[last_a], -1], cells[at_b[last_b], -1] = ord("|"), ord(";")
        return cells[cells != 0].tobytes(), links, shut, n

    def fragment(self, a: Tokens, b: Tokens, starts_shut: bool) -> Fragment:
        """The fragment of one range; ``starts_shut`` says that a group can't begin before it."""
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(common):
            heads, tails = ((NONE, NONE), (a, b)) if starts_shut else ((a, b), (NONE, NONE))
            return Fragment(starts_shut, *heads, b"", 0, NONE.ids, *tails)
        low = common[0] if not starts_shut else -1
        cuts = [np.searchsorted(side.ends, [low, common[-1]], "right") for side in (a, b)]
        (a0, a1), (b0, b1) = cuts
        text, links, shut, _ = self.close(a.part(a0, a1), b.part(b0, b1)) if a1 > a0 else (b"", NONE.ids, NONE.ids, None)
        return Fragment(True, a.part(0, a0), b.part(0, b0), text, int(shut.sum()), links,
                        a.part(a1, len(a.ids)), b.part(b1, len(b.ids)))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges: what is open between them may close groups."""
        open_a, open_b = (left.first_tail, left.second_tail) if left.shut else (left.first_head, left.second_head)
        middle = self.fragment(open_a.then(right.first_head), open_b.then(right.second_head), left.shut)
        heads = (left.first_head, left.second_head) if left.shut else (middle.first_head, middle.second_head)
        tails = (right.first_tail, right.second_tail) if right.shut else (middle.first_tail, middle.second_tail)
        return Fragment(middle.shut or right.shut, *heads, left.groups + middle.groups + right.groups,
                        left.n_groups + middle.n_groups + right.n_groups,
                        np.concatenate([left.links, middle.links, right.links]), *tails)


def _packed(links: np.ndarray) -> bytes:
    """Sorted links as differences, which compress well."""
    return np.diff(np.sort(links), prepend=0).astype(np.uint32).tobytes()


def _unpacked(links: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(links.as_buffer(), np.uint32), dtype=np.int64)


class _Shared(NamedTuple):
    """The tokenizer files as broadcast to the executors."""

    byte_level: object
    pieces: object

    def aligner(self) -> Aligner:
        return Aligner(self.byte_level.value, self.pieces.value)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
RANGES = "row long, doc_id long, place long, first string, second string, first_start long, second_start long"
OPEN = ("first_head", "second_head", "first_tail", "second_tail")
FRAGMENTS = ("row long, doc_id long, place long, same boolean, n_a long, n_b long, shut boolean, groups binary, "
             "n_groups long, links binary, " + ", ".join(f"{part} binary" for part in OPEN))
WITHOUT_TOKENS = (0, 0, 0, 0, "", b"")


def _align_short(docs: DataFrame, shared: _Shared) -> DataFrame:
    """Alignments of documents that one task encodes whole."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.aligner()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                pairs = aligner.encode([" " + t for t in texts], texts)
                rows: list[tuple] = [WITHOUT_TOKENS] * len(texts)
                good = [i for i, pair in enumerate(pairs) if pair and texts[i]]
                if good:
                    # Texts end at common bytes, so those of a batch are aligned as if they were one.
                    first, second = ([pairs[i][side] for i in good] for side in (0, 1))
                    a, b = aligner.tokens(np.concatenate(first), np.concatenate(second))
                    text, links, shut, n = aligner.close(a, b)
                    end_a, end_b = (np.cumsum(list(map(len, side))) - 1 for side in (first, second))
                    letters = sum(np.cumsum(aligner.n_digits[side.ids] + 1)[end] for side, end in ((a, end_a), (b, end_b)))
                    ends = np.stack([letters, np.cumsum(n)[end_a], np.cumsum(shut)[end_a]], 1).tolist()
                    for i, ids, other, (t0, l0, g0), (t1, l1, g1) in zip(good, first, second, [[0, 0, 0], *ends], ends):
                        rows[i] = (len(ids), len(other), g1 - g0, l1 - l0,
                                   hashlib.sha256(text[t0:t1 - 1]).hexdigest(), _packed(links[l0:l1]))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows))], _arrow(ALIGNED))

    return docs.mapInArrow(align, ALIGNED)


def _ranges(docs: DataFrame, size: int) -> DataFrame:
    """Each tokenizer's part of each range of the documents.

    A range starts for a tokenizer at the first safe place after a multiple of ``size`` characters,
    so the two parts of one range may start and end at different bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, sides = " " + row["text"], []
                for pattern in (BYTE_LEVEL_CUT, PIECE_CUT):
                    cuts = [0]
                    for at in range(size, len(text), size):
                        found = pattern.search(text, max(at, cuts[-1]))
                        cuts.append(found.start() if found else len(text))
                    parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
                    sides += [parts, np.cumsum([0, *(len(p.encode()) for p in parts[:-1])])]
                for place, (first, first_start, second, second_start) in enumerate(zip(*sides)):
                    values = row["row"], row["doc_id"], place, first, second[1:], first_start, second_start
                    yield pa.record_batch([[v] for v in values], _arrow(RANGES))

    return docs.select("row", "doc_id", "text").mapInArrow(cut, RANGES)


def _to_row(fragment: Fragment) -> dict:
    row = {part: np.stack(getattr(fragment, part)).tobytes() for part in OPEN}
    return row | {"shut": fragment.shut, "groups": fragment.groups, "n_groups": fragment.n_groups, "links": fragment.links.tobytes()}


def _from_row(row: dict) -> Fragment:
    parts = {part: Tokens(*np.frombuffer(row[part], np.int64).reshape(2, -1)) for part in OPEN}
    return Fragment(shut=row["shut"], groups=row["groups"], n_groups=row["n_groups"], links=np.frombuffer(row["links"], np.int64), **parts)


def _align_long(docs: DataFrame, shared: _Shared, size: int) -> DataFrame:
    """Alignments of documents whose ranges are encoded by different tasks and joined in a tree."""
    # The written rows keep the numbers that tell documents with equal ids apart.
    ranges = materialize(_ranges(docs.withColumn("row", F.monotonically_increasing_id()), size))
    last = ranges.agg(F.max("place")).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.aligner()
        for batch in batches:
            for r in batch.to_pylist():
                pair, = aligner.encode([r["first"]], [r["second"]])
                a, b = aligner.tokens(*pair, r["first_start"], r["second_start"]) if pair else (NONE, NONE)
                row = {"row": r["row"], "doc_id": r["doc_id"], "place": r["place"], "same": pair is not None,
                       "n_a": len(a.ids), "n_b": len(b.ids)} | _to_row(aligner.fragment(a, b, starts_shut=r["place"] == 0))
                yield pa.RecordBatch.from_pylist([row], _arrow(FRAGMENTS))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.aligner()
        for batch in batches:
            for neighbours in batch.column("neighbours"):
                rows = neighbours.as_py()
                same = all(r["same"] for r in rows)
                whole = reduce(aligner.join, map(_from_row, rows)) if same else _from_row(rows[0])
                row = {"row": rows[0]["row"], "doc_id": rows[0]["doc_id"], "place": rows[0]["place"] // FAN_IN, "same": same,
                       "n_a": sum(r["n_a"] for r in rows), "n_b": sum(r["n_b"] for r in rows)} | _to_row(whole)
                yield pa.RecordBatch.from_pylist([row], _arrow(FRAGMENTS))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                links = np.frombuffer(r["links"], np.int64)
                found = (r["n_a"], r["n_b"], r["n_groups"], len(links), hashlib.sha256(r["groups"][:-1]).hexdigest(), _packed(links))
                yield pa.record_batch([[v] for v in (r["doc_id"], *(found if r["same"] else WITHOUT_TOKENS))], _arrow(ALIGNED))

    fragments = ranges.repartition("row", "place").mapInArrow(encode, FRAGMENTS)
    while last:
        last //= FAN_IN
        neighbours = F.struct("place", *(c for c in fragments.columns if c != "place"))
        fragments = (fragments.groupBy("row", F.expr(f"place div {FAN_IN}"))
                     .agg(F.sort_array(F.collect_list(neighbours)).alias("neighbours"))
                     .select("neighbours").mapInArrow(join, FRAGMENTS))
    return fragments.mapInArrow(finish, ALIGNED)


def _link_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``(link, n, best)``: how many documents hold a link, and whether no link of its first token has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.record_batch(list(np.unique(np.concatenate(waiting), return_counts=True)), ["link", "n"])

        waiting, size = [np.empty(0, np.int64)], 0
        for batch in batches:
            for links in batch.column("links"):
                waiting.append(np.unique(_unpacked(links)))
                size += len(waiting[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    waiting, size = [np.empty(0, np.int64)], 0
        yield counted()

    counts = materialize(aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")))
    first = F.expr(f"link div {second_size}")
    # One row for each token of the first vocabulary at most.
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    return materialize(counts.join(F.broadcast(highest), first == F.col("first"))
                       .select("link", "n", (F.col("n") == F.col("highest")).alias("best")))


def _with_counts(aligned: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to rows with a unique ``row``.

    Links held by at least one in ``frequent`` of all (document, link) pairs are looked up in a
    broadcast table, which so has at most ``frequent`` rows. The rest are joined by link, and no link
    has many rows there.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = -(-total // frequent)
    table = counts.where(F.col("n") >= least).orderBy("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("link", "n", "best")])

    def look_up(links: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        links, known = _unpacked(links), shared.value[0]
        at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
        return links, at, known[at] == links if len(known) else np.zeros(len(links), bool)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = shared.value
        for batch in batches:
            sums = []
            for links in batch.column("links"):
                _, at, found = look_up(links)
                sums.append((int(best[at[found]].sum()), int(n[at[found]].sum())))
            yield pa.record_batch([*batch.columns[:-1], *map(pa.array, zip(*sums))], [*batch.schema.names[:-1], "n_best", "count_sum"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, links in zip(batch.column("row"), batch.column("links")):
                links, _, found = look_up(links)
                rare, times = np.unique(links[~found], return_counts=True)
                yield pa.record_batch([np.full(len(rare), row.as_py()), rare, times], ["row", "link", "times"])

    schema = aligned.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    looked_up = aligned.select(*schema.names[:-2], "links").mapInArrow(add, schema)
    rare = (aligned.select("row", "links").mapInArrow(rest, "row long, link long, times long")
            .join(counts.where(F.col("n") < least), "link").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    return (looked_up.join(rare, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
            .drop("rare_best", "rare_sum"))


def align_tokens(docs: DataFrame, folder: str | None = None, size: int = RANGE, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs``.

    A link counts as often as documents hold it. ``n_best`` counts links that are among the most
    frequent ones of their first token, ``count_sum`` adds the counts of all links. The digest is that
    of the groups, written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or changed by a tokenizer
    have no tokens, zeros and an empty digest. Each row is a document, also where ids repeat or are
    null; other columns are left out.

    The tokenizer files lie in ``folder`` or in TOKENIZER_DIR. Texts of over ``size`` characters are
    encoded in ranges of that size.
    """
    spark, folder = docs.sparkSession, folder or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = read_vocabulary(spark, os.path.join(folder, BYTE_LEVEL)), _read_bytes(spark, os.path.join(folder, PIECES))
    shared = _Shared(spark.sparkContext.broadcast(byte_level), spark.sparkContext.broadcast(pieces))
    second_size = len(Aligner(byte_level, pieces).second_bytes)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > size, F.lit(False))
    aligned = materialize(_align_short(docs.where(~long), shared).union(_align_long(docs.where(long), shared, size))
                          .withColumn("row", F.monotonically_increasing_id()))
    return _with_counts(aligned, _link_counts(aligned, second_size), frequent).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignments of all documents."""
    return align_tokens(read_table(spark, root, "documents"))
