"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Merging keeps a segment tree over the ranks of neighbouring pairs. Its root is the lowest
rank and, among equals, the leftmost place; a merge changes three leaves, each updated in
logarithmic time, so a word of a million letters stays feasible. Text parts recur, so a
worker remembers the ids of recent ones.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: White space as the vocabulary's split pattern understands it.
_S = r"\t\n\x0b\x0c\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, words, numbers and marks, each with a space before it, then white space.
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")

NOTHING = 1 << 62
PLACE_BITS = 36


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1 characters
    stand for themselves, the others take letters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encoder and decoder of one vocabulary file."""

    ROOM = 120_000_000  # bytes remembered by one Python worker before it starts afresh

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, letters = content["model"]["vocab"], byte_letters()
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[x] for x in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.of_byte = {b: ids[letter] for letter, b in letters.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        #: By pair of ids: the pair's rank, and the id it becomes.
        self.rank = {(ids[a], ids[b]): i for i, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.used = 0

    def merge(self, data: bytes) -> list[int]:
        """Ids of one text part, by merging its lowest-ranked, leftmost pair until none is left."""
        symbols = [self.of_byte[b] for b in data]
        n, rank, merged = len(symbols), self.rank, self.merged
        if n < 2:
            return symbols
        width = 1 << (n - 2).bit_length()
        tree = [NOTHING] * (2 * width)
        for i in range(n - 1):
            found = rank.get((symbols[i], symbols[i + 1]))
            if found is not None:
                tree[width + i] = found << PLACE_BITS | i
        for i in range(width - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            i += width
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                value = other if other < value else value
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value

        while tree[1] < NOTHING:
            found, i = tree[1] >> PLACE_BITS, tree[1] & (1 << PLACE_BITS) - 1
            gone = after[i]
            symbols[i], symbols[gone] = merged[found], -1
            right = after[i] = after[gone]
            if gone < n - 1:
                put(gone, NOTHING)
            if right < n:
                before[right] = i
                found = rank.get((symbols[i], symbols[right]))
                put(i, NOTHING if found is None else found << PLACE_BITS | i)
            else:
                put(i, NOTHING)
            if before[i] >= 0:
                left = before[i]
                found = rank.get((symbols[left], symbols[i]))
                put(left, NOTHING if found is None else found << PLACE_BITS | left)
        return [x for x in symbols if x >= 0]

    def _ordinary(self, text: str) -> bytes:
        parts, known = PARTS.findall(text), self.known
        for part in set(parts).difference(known):
            ids = np.array(self.merge(part.encode()), "<u4").tobytes()
            known[part] = ids
            self.used += 200 + 4 * len(part) + len(ids)
        encoded = b"".join(map(known.__getitem__, parts))
        if self.used > self.ROOM:
            self.known, self.used = {}, 0
        return encoded

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; names of special tokens give their id."""
        if not self.special_at:
            return self._ordinary(text)
        parts = self.special_at.split(text)
        names = [self.special[x].to_bytes(4, "little") for x in parts[1::2]]
        ordinary = [self._ordinary(x) for x in parts[::2]]
        return ordinary[0] + b"".join(a + b for a, b in zip(names, ordinary[1:], strict=True))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the encoded text as binary little-endian 32-bit integers.

    Null texts count as empty and give no ids; repeated rows are encoded each; further
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [vocabulary(path).encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_digests(encoded: DataFrame, path: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            texts = (vocabulary(path).decode(ids).encode() for ids in rows)
            columns = [
                batch.column(0),
                pa.array([len(ids) // 4 for ids in rows], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in rows], pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded, and decoded from its ids again, as digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode_digests(encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), path), path)
