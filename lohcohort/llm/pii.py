"""Personal data in texts: found by anchors, bounded and validated by local parsers.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, the ``://`` of a
scheme and cue words of identifiers, in any case. At each anchor a parser for its kind looks at the
characters around it, settles where the item begins and ends, and checks it (parts of an
IP address, Luhn digits of a card, the remainder of an IBAN). Most text has no anchor and
is passed over once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/?#]+")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,20}\Z")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
_ASSIGNED = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}(?:(["'])(?P<quoted>[^"'\s]{16,})\1|(?![A-Za-z_][A-Za-z0-9_.]*(?:\(|://))(?P<bare>[^"'\s:=>][^"'\s]{14,}[^"'\s.,;:!?)\]}]))""")

#: Cue words of identifiers, by the parser they call.
CUES = {"iban": "iban", "akia": "access key", "token": "assigned", "secret": "assigned", "password": "assigned", "api_key": "assigned"}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    signs = {"@": "email", "+": "phone", "://": "login"} | dict.fromkeys("0123456789", "digit")
    for cue, parser in (signs | CUES).items():
        automaton.add_word(cue, (parser, len(cue)))
    automaton.make_automaton()
    return automaton


def lowered(text: str) -> str:
    """The text in lower case with every character in its place."""
    return text.replace("\u0130", "i").lower()  # the one letter whose lower case is two characters


def assigned_value(text: str, at: int) -> tuple[int, int] | None:
    """Where the secret assigned at ``at`` begins and ends.

    A value without quotes may also be a word of prose or a name, call or address in code:
    calls and addresses never count, nor what has nothing but small letters after the first.
    """
    m = _ASSIGNED.match(text, at)
    if m and m["bare"]:
        letters = re.sub(r"[-_./{}$]", "", m["bare"])
        if letters.isalpha() and letters[1:].islower():
            return None
    return m and m.span("bare" if m["bare"] else "quoted")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each item by start, then kind; places count code points.

    Items of one kind never overlap; items of different kinds may.
    """
    found: list[tuple[int, int, str]] = []
    over = dict.fromkeys((*KINDS, "digits"), 0)  # where the last match of each kind ended

    def add(start: int, end: int, kind: str) -> None:
        found.append((start, end, kind))
        over[kind] = end

    for last, (parser, size) in anchors().iter(lowered(text)):
        at = last + 1 - size
        if parser == "digit":
            if at >= over["ip"] and at >= over["digits"]:
                if m := _IP.match(text, at):
                    over["ip"] = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                        found.append((at, m.end(), "ip"))
                else:  # nor does a match begin later in this number
                    over["digits"] = _DIGITS.match(text, at).end()
            if at >= over["card"] and (m := _CARD.match(text, at)):
                over["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((at, m.end(), "card"))
        elif parser == "email":
            start = at
            while start > over["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add(start, m.end(), "email")
        elif parser == "phone":
            if at >= over["phone"] and (m := _PHONE.match(text, at)):
                over["phone"] = m.end()
                if 10 <= sum("0" <= x <= "9" for x in m[0]) <= 15:
                    found.append((at, m.end(), "phone"))
        elif parser == "login":
            scheme = _SCHEME.search(text, max(over["login"], at - 21), at)
            if scheme and (m := _LOGIN.match(text, at)):
                add(scheme.start(), m.end(), "login")
        elif parser == "iban":
            if at >= over["iban"] and (m := _IBAN.match(text, last + 1)) and valid_iban(m[1]):
                add(m.start(1), m.end(1), "iban")
        elif at >= over["secret"]:
            if parser == "access key":
                if (at == 0 or not text[at - 1].isalnum()) and (m := _ACCESS_KEY.match(text, at)):
                    add(at, m.end(), "secret")
            elif value := assigned_value(text, last + 1):
                add(*value, "secret")
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redact(text: str) -> str:
    """The text with each item replaced by its kind in angle brackets; overlapping items by one."""
    parts, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as ``kind:start:end``.

    Null texts count as empty; repeated rows are scanned each; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(text or "") for text in batch.column(1).to_pylist()]
            base = [[x for x in row if x[2] in BASE_KINDS] for row in spans]
            counts = [pa.array([sum(x[2] == kind for x in row) for row in base], pa.int64()) for kind in BASE_KINDS]
            digests = pa.array([hashlib.sha256(_joined(row).encode()).hexdigest() for row in base], pa.string())
            columns = [batch.column(0), *counts, digests, pa.array(map(_joined, spans), pa.string())]
            yield pa.record_batch(columns, names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def scanned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data found in every document."""
    return scan(spark.read.parquet(f"{tables}/documents.parquet"))


def redact_all(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with personal data replaced in ``text``; ``n_chars`` follows."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    changed = docs.withColumn("text", redacted("text"))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
