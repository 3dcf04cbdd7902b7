"""Find credentials in texts: by their known forms, and by how hard a value is to guess.

Known forms are assignments to credential names, access key ids and long runs of
hexadecimal digits. Besides these, every value that stands in a credential context
is priced by the number of guesses it would take: the cheapest way to spell it out
of common words, dates, repeats, keyboard walks and single characters. Common words
are those of weak passwords and those that the texts themselves use most. Values that
cost too much to be a placeholder or an ordinary word are reported as well, except
plain web and e-mail addresses.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
LEAST_BITS = 40.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{16}")
# After "bearer" white space is enough; outside an authorization header the value then needs a digit or a capital after
# a small letter, as "bearer" is also a word of prose.
_CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|auth|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?\x20*(?:=>|:=|[:=])\x20*|authorization["']?\x20*[:=]\x20*["']?bearer\s+"""
    r"""|bearer\s+(?=["']?[^\s"',;<>]*(?-i:[0-9]|[a-z][A-Z])))["']?([^\s"',;<>]{8,})""",
    re.IGNORECASE | re.ASCII,
)

# Words often found in weak passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "user", "test", "example", "changeme", "change", "your", "here",
    "token", "secret", "key", "api", "letmein", "monkey", "dragon", "master", "hello", "love", "summer", "winter",
    "spring", "autumn", "monday", "friday", "january", "december", "default", "sample", "demo", "dummy", "value",
    "string", "null", "none", "true", "false", "undefined", "required", "access", "private", "public", "root", "guest",
    "temp", "pass", "word", "new", "old", "the", "this", "that", "with", "and", "for", "not", "from", "environment",
    "config", "process", "insert", "replace", "enter", "redacted", "hidden", "placeholder",
)
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

# A web address without user, query or fragment, or an e-mail address.
_ADDRESS = re.compile(r"[a-z][a-z0-9+.\-]*://[^\s@?#]+|(?:mailto:)?[\w.+\-]+@[\w\-]+(?:\.[\w\-]+)+", re.IGNORECASE)
CORPUS_WORDS = 50_000  # bounds what is sent to all tasks
_LEAST_SEEN = 3

_DATE = re.compile(
    r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d"
)
_YEAR = re.compile(r"(?:19|20)\d\d")
_DATE_BITS, _YEAR_BITS = log2(366 * 200), log2(200)
_CHARACTER_BITS = log2(10)  # ten guesses a character, the usual rate for text that no pattern explains
_SWITCH_BITS = 2.0  # more for each change between lower case, upper case, digits and other characters
_WALKS = frozenset(a + b for row in KEYBOARD_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x)))


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def guess_bits(value: str, words: Sequence[str] = COMMON_WORDS) -> float:
    """Base-2 logarithm of the guesses the cheapest spelling of ``value`` takes."""
    low = value.lower()
    ranks = _word_ranks(tuple(words))
    kinds = [1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 4 for c in value]
    ends: dict[int, list[tuple[int, float]]] = {}
    for pattern, bits in ((_DATE, _DATE_BITS), (_YEAR, _YEAR_BITS)):
        for found in pattern.finditer(low):
            ends.setdefault(found.end(), []).append((found.start(), bits))
    cost = [0.0]
    for i in range(1, len(low) + 1):
        switched = i == 1 or kinds[i - 1] != kinds[i - 2]
        best = cost[i - 1] + _CHARACTER_BITS + _SWITCH_BITS * switched
        if i > 2 and _walks(low[i - 3], low[i - 2]) and _walks(low[i - 2], low[i - 1]):
            best = min(best, cost[i - 1] + 1)
        for start, bits in ends.get(i, ()):
            best = min(best, cost[start] + bits)
        for unit in range(1, min(8, i // 2) + 1):
            if low[i - unit : i] == low[i - 2 * unit : i - unit]:
                best = min(best, cost[i - unit] + 1 + log2(unit))
        for length in ranks.lengths:
            bits = ranks.bits.get(low[i - length : i]) if length <= i else None
            if bits is not None:
                best = min(best, cost[i - length] + bits + (3 in kinds[i - length : i]))
        cost.append(best)
    return cost[-1]


class _Ranks(NamedTuple):
    bits: dict[str, float]
    lengths: tuple[int, ...]


@lru_cache(maxsize=4)
def _word_ranks(words: tuple[str, ...]) -> _Ranks:
    bits = {word: log2(rank + 2) for rank, word in enumerate(words)}
    return _Ranks(bits, tuple(sorted({len(w) for w in words})))


def _walks(a: str, b: str) -> bool:
    return a + b in _WALKS or (a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1)


def known_forms(text: str) -> list[Span]:
    """Credentials of known forms, by start; matches of one form do not overlap each other."""
    found = []
    assigned = ":" in text or "=" in text
    if assigned:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if _LONG_HEX.search(text):
        found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text) if len(m[0]) >= 16]
    return sorted(found)


def hard_values(text: str, known: list[Span], least_bits: float = LEAST_BITS, words: Sequence[str] = COMMON_WORDS) -> list[Span]:
    """Values in a credential context that cost ``least_bits`` or more to guess, unless one span of ``known`` covers them."""
    if ":" not in text and "=" not in text and "bearer" not in text.lower():
        return []
    starts, reach = [s.start for s in known], list(accumulate((s.end for s in known), max))

    def covered(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end

    return [
        Span(m.start(1), 3, m.end(1))
        for m in _CONTEXT.finditer(text)
        if not covered(*m.span(1)) and not _ADDRESS.fullmatch(m[1]) and guess_bits(m[1], words) >= least_bits
    ]


def frequent_words(docs: DataFrame, text_column: str = "text", most: int = CORPUS_WORDS) -> tuple[str, ...]:
    """Common password words, then the words of four letters or more that all texts together use most."""
    found = F.explode(F.regexp_extract_all(F.lower(F.col(text_column).cast("string")), F.lit(r"\p{L}{4,30}"), F.lit(0)))
    counts = docs.select(found.alias("word")).groupBy("word").count().where(F.col("count") >= _LEAST_SEEN)
    top = counts.orderBy(F.desc("count"), "word").limit(most).collect()
    return tuple(dict.fromkeys([*COMMON_WORDS, *(row["word"] for row in top)]))


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_bits: float = LEAST_BITS,
    words: Sequence[str] | None = None,
) -> DataFrame:
    """Every row's id with ``spans``: array of (kind, start, end), by start.

    Positions count code points, the end is exclusive. Null and empty texts have no
    spans. Each row is scanned alone and whole; repeated rows stay. ``words``, most common first, are
    cheap to guess; unless given they are counted in all texts. An empty table gives an empty result.
    """
    common = docs.sparkSession.sparkContext.broadcast(tuple(words) if words else frequent_words(docs, text_column))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_forms(text)
                found = sorted(known + hard_values(text, known, least_bits, common.value))
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_column, "spans"])

    docs = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(scan, f"`{id_column}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]", least_bits: float = LEAST_BITS) -> DataFrame:
    """``docs`` with every found credential replaced by ``mask``; all other columns and rows stay as they are.

    Spans that overlap are replaced together. A null text stays null. Common words are counted in all texts.
    """
    common = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text_column))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [None if v.as_py() is None else _masked(v.as_py(), mask, least_bits, common.value) for v in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(scan, docs.schema)


def _masked(text: str, mask: str, least_bits: float, words: Sequence[str]) -> str:
    known = known_forms(text)
    parts, done = [], 0
    for start, _, end in sorted(known + hard_values(text, known, least_bits, words)):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
