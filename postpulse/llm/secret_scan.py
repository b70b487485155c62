"""Secrets in texts: fixed patterns and an assignment-aware reading of source and configuration syntax.

The lexer reads ``name = literal`` pairs as source code, JSON, YAML, INI and shell files write them.
A name given as a value passes its constant on, so a literal also answers for the names it reaches.
Without quotes only the whole value of a configuration line is a literal, unless it is a word or a dotted name.
A literal is reported when the most sensitive of these names and its own randomness speak for a
secret.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.llm.frames import text_rows

KINDS = ("assign", "access", "hex", "literal")
MARK = "[secret]"
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_STRING = r'''"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*\''''
_PAIR = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*)["']?\]?[\x20\t]*(?::=|=>|=|:)[\x20\t]*((?:{_STRING})(?:[\x20\t]*\+[\x20\t]*(?:{_STRING}))*|[^\s"',;(){{}}\[\]<>]+)""",
    re.ASCII,
)
_PIECE = re.compile(_STRING)
# what may follow a value without quotes in a configuration line, and what names something instead of holding it
_LINE_END = re.compile(r"[\x20\t]*(?:\Z|[#;\r]|//)")
_REFERENCE = re.compile(r"[A-Za-z_-]+|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+", re.ASCII)
_SEPARATOR = re.compile("[:=]")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# how much a part of a name says that its value is secret
SENSITIVE_PARTS = {
    "apikey": 1.0,
    "auth": 0.6,
    "bearer": 0.8,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.5,
    "pass": 0.8,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "private": 0.5,
    "pwd": 1.0,
    "salt": 0.5,
    "secret": 1.0,
    "signature": 0.5,
    "token": 0.9,
}
LEAST_SCORE = 0.5


class Span(NamedTuple):
    """A find: code points from ``start`` to ``end``, of which those from ``value_start`` on are secret."""

    kind: str
    start: int
    end: int
    value_start: int


def sensitivity(name: str) -> float:
    """From 0 to 1: how strongly a name points to a secret; several hints add up."""
    parts = {p.lower() for p in _NAME_PART.findall(name)}
    return min(1.0, sum(SENSITIVE_PARTS.get(p, 0.0) for p in parts))


def randomness(value: str) -> float:
    """From 0 to 1: length and entropy of a literal; spaces, paths and templates count as 0."""
    if len(value) < 8 or re.search(r"\s|://|\$\{|\{\{|^<.*>$|^(.)\1*$", value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.5 if classes < 2 else 1.0)


def _assignment_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every line with an assignment sign; each character is looked at a few times at most."""
    at = 0
    while sign := _SEPARATOR.search(text, at):
        start = text.rfind("\n", at, sign.start()) + 1 or at
        end = text.find("\n", sign.end())
        at = end if end >= 0 else len(text)
        yield start, at


def secret_literals(text: str) -> Iterator[Span]:
    """Literals that are assigned to sensitive names, directly or through other names."""
    literals: dict[str, list[tuple[int, int, str]]] = {}  # the constants that a name holds
    targets: dict[tuple[int, int, str], float] = {}
    for start, end in _assignment_lines(text):
        for pair in _PAIR.finditer(text, start, end):
            name, value, at = pair[1], pair[2], pair.start(2)
            if value[0] in "\"'":
                pieces = [(p.start() + 1, p.end() - 1) for p in _PIECE.finditer(text, at, pair.end())]
                whole = "".join(text[a:b] for a, b in pieces)
                held = [(a, b, whole) for a, b in pieces]
            elif value in literals:
                held = literals[value]
            elif _LINE_END.match(text, pair.end(), end) and not _REFERENCE.fullmatch(value):
                held = [(at, at + len(value), value)]
            else:  # a call, another name or a plain word
                held = []
            literals[name] = held
            for literal in held:
                targets[literal] = max(targets.get(literal, 0.0), sensitivity(name))
    for (start, end, whole), score in targets.items():
        if end > start and score and score * randomness(whole) >= LEAST_SCORE:
            yield Span("literal", start, end, start)


def find_secrets(text: str | None) -> list[Span]:
    """All finds by start, then in the order of ``KINDS``.  Literals inside a pattern's find aren't repeated."""
    text = text or ""
    found = [Span("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [Span("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        found.sort(key=lambda s: s.start)
        starts, reach = [s.start for s in found], [0, *accumulate((s.end for s in found), max)]
        found += [s for s in secret_literals(text) if reach[bisect_right(starts, s.start)] < s.end]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every secret value replaced by ``MARK``; overlapping values become one mark."""
    if not spans:
        return text
    out, at = [], 0
    for a, b in sorted((s.value_start, s.end) for s in spans):
        if a >= at:
            out += [text[at:a], MARK]
        at = max(at, b)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, text: str = "text", masked: bool = False) -> DataFrame:
    """Find the secrets of every text.

    Returns ``row`` (a struct of the other columns) and ``spans`` (kind, start, end and value_start in
    code points, end exclusive); with ``masked`` also ``masked``, the text with secret values replaced.
    Texts are scanned whole.  A null or empty text has no spans and stays as it is; repeated rows give
    equal results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [find_secrets(t) for t in texts]
            columns = [batch["row"], pa.array([[s._asdict() for s in own] for own in spans], spans_type)]
            if masked:
                columns.append(pa.array(map(mask, texts, spans), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())]))
    rows = text_rows(docs, text)
    span = T.StructType([T.StructField("kind", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("start", "end", "value_start")])
    fields = [rows.schema["row"], T.StructField("spans", T.ArrayType(span))] + [T.StructField("masked", T.StringType())] * masked
    names = [f.name for f in fields]
    return rows.mapInArrow(scan, T.StructType(fields))
