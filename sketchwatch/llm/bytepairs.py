"""Byte-level BPE encoding and decoding by a public rank file.

Each piece that the split pattern cuts from a text is merged on its own. A segment
tree over the piece's byte positions holds the rank of the pair that starts at each
position; its root is the leftmost pair of least rank. A merge updates the tree at
the merged position and its live neighbours, so a piece of n bytes takes
O(n log n), however long it is. Short pieces, nearly all of them, are merged many
at a time: their trees are the rows of one matrix.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import by_size, encoded

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: A blank between two visible characters always starts a new match of the pattern,
#: so a text may be cut there first and what follows from each part remembered.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: No pair starts here. Larger than any rank with its position.
_NONE = 1 << 62
#: Most bytes of a piece that is merged together with others.
SHORT = 32


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: base64 of the token's bytes, a blank, its id.

    The path may be local to the Spark driver or anything that Spark reads. A
    vocabulary has a fixed size, so every task may hold it.
    """
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().decode("ascii").split("\n")
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: repeatedly join the leftmost pair of least rank."""
    known = ranks.get(piece)
    if known is not None:
        return [known]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    bits = width.bit_length()
    get = ranks.get
    # A leaf holds rank and position in one number, so the least is also the leftmost.
    tree = [_NONE] * (2 * width)
    for i in range(n - 1):
        rank = get(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank << bits | i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after = list(range(1, n + 1))
    before = list(range(-1, n))

    def put(at: int, value: int) -> None:
        node = width + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while (least := tree[1]) != _NONE:
        at = least & (1 << bits) - 1
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        put(gone, _NONE)
        rank = get(piece[at:after[end]]) if end < n else None
        put(at, _NONE if rank is None else rank << bits | at)
        if at:
            left = before[at]
            rank = get(piece[left:end])
            put(left, _NONE if rank is None else rank << bits | left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Merges:
    """Ranks of pairs of ids, and the merging of many short pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 24 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two ids join to, ``_NONE`` where there is none."""
        wanted = left << 24 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed; all have at most ``SHORT`` bytes."""
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        least = 0
        for width in (2, 4, 8, 16, SHORT):
            rows = np.flatnonzero((sizes <= width) & (sizes > least))
            least = width
            for some in np.array_split(rows, len(rows) // 8_000 + 1):
                if len(some):
                    data = b"".join([pieces[i].ljust(width, b"\0") for i in some.tolist()])
                    for i, ids in zip(some.tolist(), self._merge(data, sizes[some], width)):
                        out[i] = ids
        return out

    def _merge(self, data: bytes, sizes: np.ndarray, width: int) -> list[bytes]:
        """Every row of ``ids``, ``after``, ``before`` and ``tree`` belongs to one piece;
        rows are addressed in the flattened arrays."""
        m, bits, wide = len(sizes), width.bit_length(), width + 1
        place = np.arange(width)
        ids = np.full((m, wide), -1, dtype=np.int64)
        ids[:, :width] = np.where(place < sizes[:, None],
                                  self.single[np.frombuffer(data, dtype=np.uint8).reshape(m, width)], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), m)
        before = np.tile(np.arange(-1, width), m)
        tree = np.full((m, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = self._leaf(ids[:, :-1], ids[:, 1:], bits, place)
        level = width
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2
        ids, tree = ids.reshape(-1), tree.reshape(-1)

        def put(row: np.ndarray, at: np.ndarray, leaf: np.ndarray | int) -> None:
            root, node = row * (2 * width), at + width
            tree[root + node] = leaf
            for _ in range(bits - 1):
                node >>= 1
                child = root + 2 * node
                tree[root + node] = np.minimum(tree[child], tree[child + 1])

        row = np.arange(m)
        while len(row := row[(least := tree[row * (2 * width) + 1]) != _NONE]):
            least = least[least != _NONE]
            start, at, joined = row * wide, least & (1 << bits) - 1, least >> bits
            gone = after[start + at]
            end = after[start + gone]
            ids[start + at], ids[start + gone] = joined, -1
            after[start + at], before[start + end] = end, at
            put(row, gone, _NONE)
            put(row, at, self._leaf(joined, ids[start + end], bits, at))
            inner = np.flatnonzero(at)
            left = before[(start + at)[inner]]
            put(row[inner], left, self._leaf(ids[start[inner] + left], joined[inner], bits, left))
        live = ids.reshape(m, wide) >= 0
        flat, ends = ids[live.reshape(-1)].astype("<i4").tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, bits: int, at: np.ndarray) -> np.ndarray:
        rank = self.rank(left, right)
        return np.where(rank == _NONE, _NONE, rank << bits | at)


class Encoder:
    """Encodes texts and remembers the packed ids of about ``most`` parts between blanks."""

    def __init__(self, ranks: dict[bytes, int], merges: Merges, most: int = 400_000):
        self.ranks, self.merges, self.most = ranks, merges, most
        self.pattern = regex.compile(PATTERN)
        self.parts: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        cut = [_parts(text) for text in texts]
        known = self.parts
        if len(known) > self.most:
            known.clear()
        new = {part: self.pattern.findall(part) for part in set(chain.from_iterable(cut)).difference(known)}
        ids: dict[str, bytes] = {}
        short = []
        for piece in set(chain.from_iterable(new.values())):
            if piece in known:
                ids[piece] = known[piece]
                continue
            data = encoded(piece)
            if data in self.ranks:
                ids[piece] = _pack([self.ranks[data]])
            elif len(data) <= SHORT:
                short.append((piece, data))
            else:
                ids[piece] = _pack(merge(data, self.ranks))
        ids.update(zip([p for p, _ in short], self.merges.merge_all([data for _, data in short])))
        for part, found in new.items():
            known[part] = b"".join([ids[piece] for piece in found])
        return [np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype="<i4") for parts in cut]


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<i4").tobytes()


def _parts(text: str) -> list[str]:
    """A text cut before every blank that stands between two visible characters."""
    # Of all white space and control characters, only the blank is printable.
    if (text.replace("\n", "").isprintable() and "  " not in text and " \n" not in text and "\n " not in text
            and text[:1] != " " != text[-1:]):
        return text.replace(" ", "\0 ").split("\0")
    return [part if i == 0 else " " + part for i, part in enumerate(_CUT.split(text))]


def _bounds(sizes) -> np.ndarray:
    """Where each of several runs of the given sizes begins, and the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (array of int).

    Null and empty texts have no ids. Rows that repeat are encoded alike; other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, Merges(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in batches:
            for a, b in by_size(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()):
                part = batch.slice(a, b - a)
                found = encoder.encode_all([text or "" for text in part["text"].to_pylist()])
                ids = pa.ListArray.from_arrays(pa.array(_bounds([len(own) for own in found])), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


class Decoder:
    """Looks up the bytes of many ids at once in one buffer of all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        tokens = sorted(ranks, key=ranks.__getitem__)
        sizes[[ranks[token] for token in tokens]] = [len(token) for token in tokens]
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def content(self, ids: np.ndarray, most: int = 1 << 15) -> bytes:
        """Bytes of the ids, ``most`` ids at a time: the arrays take about 100 bytes for each id."""
        return b"".join([self._content(ids[i:i + most]) for i in range(0, len(ids), most)])

    def _content(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - np.cumsum(sizes) + sizes
        return self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Bytes of every array of ids: ``doc_id``, ``ids`` and ``content``; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy()
            for a, b in by_size(sizes.tolist()):
                part = batch.slice(a, b - a)
                ids = part["ids"].flatten().to_numpy()
                ends = _bounds(decoder.sizes[ids])[_bounds(sizes[a:b])]
                content = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(decoder.content(ids))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], content], names=["doc_id", "ids", "content"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, content binary")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    ranks = read_ranks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("content", 256).alias("decoded_sha256"))
