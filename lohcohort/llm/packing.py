"""Packing of tokenized documents into sequences of bounded length with little padding.

Documents are cut into full windows and one remainder each. How remainders share windows
is decided on their length histogram, which has at most one entry per length whatever the
size of the corpus: the longest remaining length opens a window, and subset-sum dynamic
programming over a bitset finds the remaining lengths that fill it closest to capacity. The
combination is repeated as often as its lengths last. Documents then look up their window
by length and rank, without meeting each other in one task.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep

END_ID = 1
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Rows ranked by one task; pieces of one length are spread over parts of about this many.
ROWS_PER_PART = 5_000


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, remembering each word's ids.

    For tokenizers that drop white space and mark the end of every word part, so that the
    text between two spaces always gives the same ids.
    """

    ROOM = 120_000_000  # bytes remembered by one Python worker before it starts afresh

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.used = 0

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        missing = set(words).difference(self.known)
        if missing:
            if self.used > self.ROOM:
                self.known, self.used = {"": b""}, 0
                missing = set(words) - {""}
            self._learn(missing)
        return b"".join(map(self.known.__getitem__, words))

    def _add(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.used += 200 + 4 * len(word) + len(ids)

    def _alone(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self._add(word, np.array(encoded.ids, "<u4").tobytes())

    def _learn(self, words: set[str]) -> None:
        """Encode plain words in one go, split at word ends; a closing mark is a part of its own."""
        plain, other = {}, []
        for word in words:
            stem = word[:-1] if word[-1] in ",.!?;:" else word
            if stem.isalpha() and stem.lower().isalpha() and unicodedata.is_normalized("NFC", stem):
                plain[word] = stem
            else:
                other.append(word)
        marks = {word[-1] for word, stem in plain.items() if len(stem) < len(word)}
        self._alone([*other, *marks.difference(other).difference(self.known)])
        stems = list(set(plain.values()).difference(self.known))
        if stems:
            ids = np.array(self.tokenizer.encode(" ".join(stems), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_part[ids]) + 1
            if len(ends) == len(stems):
                for stem, start, end in zip(stems, [0, *ends[:-1]], ends, strict=True):
                    self._add(stem, ids[start:end].tobytes())
            else:
                self._alone(stems)
        for word, stem in plain.items():
            if len(stem) < len(word):
                self._add(word, self.known[stem] + self.known[word[-1]])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's tokens and closing id, cut into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encoder.encode(text or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with how many of each, whose sum comes closest to ``room`` from below."""
    reachable, steps = 1, []
    fits = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reachable >> room & 1:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << length * times & fits
            left, times = left - times, times * 2
    total, chosen = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan_windows(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which window the pieces of each length go to, by their rank among pieces of that length.

    Ranks from ``first`` on take ``each`` places a window, starting at window ``window`` and
    at ``offset`` inside it. Every combination uses up a length, so the plan has at most as
    many combinations as there are lengths.
    """
    counts, used, rows, window = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while counts:
        longest = max(counts)
        rest = {k: n - (k == longest) for k, n in counts.items() if n > (k == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, each in chosen.items():
            rows.append((length, used[length], each, window, offset))
            offset += length * each
            used[length] += times * each
            counts[length] -= times * each
            if not counts[length]:
                del counts[length]
        window += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "window", "offset"], dtype="int64").sort_values(["length", "first"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) with ``sequence_id`` and ``offset`` in the sequence.

    Null or empty texts give one piece holding the closing id alone. Repeated rows are
    packed each; an empty table gives an empty result; further columns are ignored.
    """
    pieces = keep(token_pieces(docs, tokenizer, capacity))
    parts = pieces.count() // ROWS_PER_PART + 1
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))
    counts = keep(pieces.groupBy("length", part.alias("part")).count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_windows(histogram, capacity)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    offsets = counts.select("length", "part", before.alias("before"))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    ranked = pieces.withColumn("part", part).withColumn("in_part", in_part - 1).join(offsets, ["length", "part"])
    keys = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
    columns = {name: plan[name].to_numpy() for name in ("first", "each", "window", "offset")}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            rank = rows.pop("rank").to_numpy()
            at = np.searchsorted(keys, (rows["length"].to_numpy() << 48) + rank, "right") - 1
            step, slot = np.divmod(rank - columns["first"][at], columns["each"][at])
            yield rows.assign(sequence_id=columns["window"][at] + step, offset=columns["offset"][at] + slot * rows["length"])

    named = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("in_part")).alias("rank"))
    return named.mapInPandas(place, PIECES + ", sequence_id long, offset long")


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer(tokenizers))


def pack_all(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The given documents packed into training sequences."""
    return pack(docs, _tokenizer(None))
