"""Secrets in texts, source code and configuration, found and redacted.

Fixed patterns find assignments to telling names, access keys and long hexadecimal runs.
An assignment-aware scan adds what they miss: it reads ``name = value`` pairs of common
source and configuration syntax (``=``, ``:``, ``:=``, ``=>``, quoted keys, declared types,
prefixed, escaped and triple-quoted strings, joined parts, defaults in calls, XML elements), remembers which literal each name holds, follows names used as values (``x``, ``$x``,
``${x}``), and reports literals that end up under a sensitive name.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.llm.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
#: Pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
_FIELDS = (("kind", T.StringType()), ("start", T.IntegerType()), ("end", T.IntegerType()), ("value_start", T.IntegerType()), ("name", T.StringType()), ("score", T.DoubleType()))
SPANS = T.ArrayType(T.StructType([T.StructField(*x) for x in _FIELDS]))

#: How telling the parts of a name are; parts add up.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "pass": 0.7, "auth": 0.6, "private": 0.5,
    "access": 0.4, "api": 0.4, "key": 0.5, "client": 0.2, "signing": 0.5, "encryption": 0.5,
}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[-_ ]|dummy|redacted")
NO_VALUE = re.compile(r"(?i)none|null|true|false|undefined|[x*.]+|<.*>")
REPORT_FROM = 0.6

_NAME = r"[A-Za-z_][\w.-]*+"
#: Where a name gets a value: `name: DB_PASS, value: ...`, the forms of `name = ...`, and `<name>`.
_TARGET = re.compile(
    rf"""(?<![\w.-])(?:key|name)["']?\s*+[=:]\s*+["']?(?P<entry>{_NAME})["']?[\s,]*+["']?value["']?\s*+[=:]\s*+"""
    rf"""|(?<![\w.-])[-$]*+["'`]?(?P<name>{_NAME})["'`]?\]?(?:[ \t]++string)?[ \t]*+(?P<sign>:=|=>|[:=](?!=))[ \t]*+"""
    rf"""|<(?P<element>{_NAME})(?=[^<>]*+>[^<>]*+</)"""
)
_TYPE = re.compile(r"[A-Za-z_][\w.]*+(?:\[[^\]\n=:]*+\]|<[^>\n=:]*+>|[ \t]*+\|[ \t]*+[\w.]++|\?)*+[ \t]*+=(?![=>])[ \t]*+")
_CONTENT = re.compile(r"[^<>]*+>\s*+([^<>]*+)")
_OPENING = re.compile(r"([A-Za-z_][\w.]*+)?[(\[]\s*+|\$\{\w++:?[-=]")
_CLOSING = re.compile(r"\s*+[)\]}]")
_TRIPLE = re.compile(r"""(?:[A-Za-z]{1,2}(?=["']))?(["'])\1\1((?:\\.|(?!\1\1\1)[^\\])*+)\1\1\1""", re.S)
_STRING = re.compile(r"""(?:[A-Za-z]{1,2}(?=["']))?(["'`])((?:\\.|(?!\1)[^\\\n])*+)\1""", re.S)
_REFERENCE = re.compile(rf"\$?\{{?({_NAME})\}}?(?![^\s\"',;(){{}}\[\]<>|?])")
_UNQUOTED = re.compile(r"""[^\s"',;{}()\[\]<>]++""")
_JOIN = re.compile(r"""[ \t]*+(?:\+|\|\||\?\?|or(?=[ \t]*+["']))[ \t]*+""")
_NEXT = re.compile(r"""\s*+(?:,|\+|\|\||(?=["']))\s*+""")
_FIRST_WORD = re.compile(r"[A-Za-z0-9+/_.=-]{6}")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")


def name_score(name: str) -> float:
    """How strongly a target name says that it holds a secret, from 0 to 1."""
    return min(1.0, sum(SENSITIVE_PARTS.get(part.lower(), 0.0) for part in set(_PARTS.findall(name))))


def _variety(counts: Counter, quoted: bool) -> float:
    """How much characters with these counts look like those of a secret."""
    counts = +counts
    kinds = sum(any(test(x) for x in counts) for test in (str.islower, str.isupper, str.isdigit, lambda x: not x.isalnum()))
    if counts.total() < 6 or not quoted and (kinds < 2 or not any(x.isdigit() for x in counts)):
        return 0.0  # too short, or an unquoted word of prose
    bits = -sum(n / counts.total() * math.log2(n / counts.total()) for n in counts.values())
    return min(1.0, bits / 4 + kinds / 8)


def quoted_score(value: str, phrases: bool, argument: bool) -> float:
    """How much a quoted literal looks like a secret and not a placeholder, a label or a setting's name.

    Words without digits count where ``phrases`` are expected or the first one could be a secret by
    itself. An ``argument`` of a call is often a prompt or names a setting, and then isn't one.
    """
    if PLACEHOLDER.search(value) or NO_VALUE.fullmatch(value):
        return 0.0
    if not any(x.isdigit() for x in value):
        if " " in value and (argument or name_score(value) or not (phrases or _FIRST_WORD.match(value))):
            return 0.0
        if argument and name_score(value):
            return 0.0
    return _variety(Counter(value), True)


class _Unquoted:
    """A value without quotes and, as in ``a=b=c``, its endings that are values as well.

    The endings are asked for from left to right, so that each character is counted once.
    """

    def __init__(self, text: str, start: int, end: int):
        self.text, self.at, self.end, self.counts = text, start, end, Counter(text[start:end])
        self.placeholder = max((x.start() for x in PLACEHOLDER.finditer(text, start, end)), default=-1)

    def score(self, at: int) -> float:
        self.counts.subtract(self.text[self.at : at])
        self.at = at
        return 0.0 if self.placeholder >= at else _variety(self.counts, False)


def _literals(parts: list, seen: dict[int, list]) -> Iterator[tuple[int, int, float]]:
    """The literals in ``parts`` and the lists inside, without lists that were ``seen`` before."""
    todo = [parts]
    while todo:
        if isinstance(part := todo.pop(), tuple):
            yield part
        elif id(part) not in seen:
            seen[id(part)] = part
            todo += part


def assigned_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """``start, end, name, score`` of literals that reach a sensitive name."""
    # what a name holds: literals, and the lists of the names that it was joined from
    held: dict[str, list] = {}
    told: dict[str, dict[int, list]] = {}
    run = _Unquoted("", 0, 0)

    def bare(at: int, end: int) -> tuple[int, int, float]:
        nonlocal run
        if not (run.at <= at < run.end == end):
            run = _Unquoted(text, at, end)
        return at, end, run.score(at)

    def value(at: int, phrases: bool) -> list:
        """The literals and names joined in the expression that starts ``at``."""
        parts, depth, argument = [], 0, False
        while True:
            if opening := _OPENING.match(text, at):
                depth, argument, at = depth + 1, argument or bool(opening[1]), opening.end()
                continue
            if found := _TRIPLE.match(text, at) or _STRING.match(text, at):
                parts.append((*found.span(2), quoted_score(found[2], phrases, argument)))
            elif found := _REFERENCE.match(text, at):
                parts.append(held[found[1]] if found[1] in held else bare(*found.span(1)))
            elif run.at <= at < run.end:
                parts.append(bare(at, run.end))
            elif found := _UNQUOTED.match(text, at):
                parts.append(bare(*found.span()))
            else:
                return parts
            at = found.end() if found else run.end
            while depth and (closing := _CLOSING.match(text, at)):
                depth, at = depth - 1, closing.end()
            if not (more := (_NEXT if depth else _JOIN).match(text, at)):
                return parts
            at = more.end()

    for target in _TARGET.finditer(text):
        name, at = target[target.lastgroup if target.lastgroup != "sign" else "name"], target.end()
        if target["element"]:
            content = _CONTENT.match(text, at)
            start, end = content.start(1), content.start(1) + len(content[1].rstrip())
            parts = [(start, end, quoted_score(text[start:end], True, False))]
        else:
            if target["sign"] == ":" and (kind := _TYPE.match(text, at)):
                at = kind.end()
            parts = value(at, target["sign"] != ":")
        held[name] = parts
        if named := name_score(name):
            for start, end, score in _literals(parts, told.setdefault(name, {})):
                if named * score >= REPORT_FROM:
                    yield start, end, name, named * score


def find_secrets(text: str | None) -> list[dict]:
    """All secret spans of one text by start, then kind; positions count code points."""
    spans, text = [], text or ""
    for kind, (pattern, group, least) in PATTERNS.items():
        for found in pattern.finditer(text):
            if len(found[group]) >= least:
                spans.append((found.start(), KINDS.index(kind), found.end(), found.start(group), found[1] if group else "", 1.0))
    known = sorted((value_start, end) for _, _, end, value_start, _, _ in spans)
    reach = list(accumulate((end for _, end in known), max))
    for start, end, name, score in set(assigned_literals(text)):
        before = bisect_right(known, start, key=lambda x: x[0])
        if not before or reach[before - 1] < end:  # no known secret covers it
            spans.append((start, KINDS.index("literal"), end, start, name, score))
    return [dict(kind=KINDS[kind], start=start, end=end, value_start=value, name=name, score=score) for start, kind, end, value, name, score in sorted(spans)]


def redact_text(text: str | None, marker: str = "[SECRET]") -> str | None:
    """``text`` with each secret value replaced by ``marker``; the names stay readable."""
    if not text or not (spans := find_secrets(text)):
        return text
    parts, at = [], 0
    for start, end in sorted((x["value_start"], x["end"]) for x in spans):
        if start >= at:
            parts += [text[at:start], marker]
        at = max(at, end)
    return "".join(parts) + text[at:]


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(find_secrets, na_action=None)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact_text, na_action=None)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of ``text`` replaced and ``n_chars`` brought up to date.

    Every row stays, in any number of copies; NULL and empty texts stay as they are.
    """
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the secrets of each document by pattern, with the places of all of them.

    ``base_sha256`` is the digest of the places that the fixed patterns found; ``spans``
    also lists the literals found through assignments. A NULL text counts as empty.
    """
    found = read_table(spark, base_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    of = lambda kind: F.filter("found", lambda x: x.kind == kind)
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(F.filter("found", lambda x: x.kind != "literal")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
