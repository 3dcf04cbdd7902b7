"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

A text is halved again and again, the parts are encoded alone, and neighbours are
joined on the way up. Between a character that is not white space and one that is,
the split pattern always ends a match, and neither side's matches depend on the
other side. So the tokens of a part are final but for those before its first and
after its last such place. Joining re-encodes just that window between two parts;
a part without such a place widens the window of the next join.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the public byte-level vocabularies cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARACTERS = 16_384

# White space is spelled out: Python's own idea of it takes in control characters that the split pattern does not.
_SETTLED = re.compile(r"(?<=\S)(?=[\t-\r ])")
_SETTLED_LAST = re.compile(r"(?s).*\S(?=[\t-\r ])")


class Part(NamedTuple):
    """``ids`` are final; ``left`` and ``right`` wait for their neighbours. Without ``ids``, all text is in ``left``."""

    left: str
    ids: list[int] | None
    right: str


class TreeEncoder:
    """Encodes and decodes with a rank file's contents, as its usual library does without special tokens."""

    def __init__(self, rank_file: bytes, leaf: int = LEAF_CHARACTERS):
        import tiktoken

        # merge encodes a text in one go; all else here arranges what it is given.
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        part = self._part(text, 0, len(text))
        if part.ids is None:
            return self.merge(part.left)
        return self.merge(part.left) + part.ids + self.merge(part.right)

    def _part(self, text: str, begin: int, end: int) -> Part:
        if end - begin > self.leaf:
            middle = (begin + end) // 2
            return self.join(self._part(text, begin, middle), self._part(text, middle, end))
        own = text[begin:end]
        first = _SETTLED.search(own)
        if first is None:
            return Part(own, None, "")
        last = _SETTLED_LAST.match(own).end()
        return Part(own[: first.start()], self.merge(own[first.start() : last]), own[last:])

    def join(self, a: Part, b: Part) -> Part:
        """The part that covers both, taking over their ids; joins may be grouped in any way."""
        if a.ids is None and b.ids is None:
            return self._cut(a.left + b.left)
        if a.ids is None:
            return self._between(Part("", None, ""), a.left + b.left, b)
        if b.ids is None:
            return self._between(a, a.right + b.left, Part("", None, ""))
        window = self.merge(a.right + b.left)
        a.ids.extend(window)
        a.ids.extend(b.ids)
        return Part(a.left, a.ids, b.right)

    def _cut(self, text: str) -> Part:
        first = _SETTLED.search(text)
        if first is None:
            return Part(text, None, "")
        return Part(text[: first.start()], [], text[first.start() :])

    def _between(self, a: Part, window: str, b: Part) -> Part:
        """Joins where one side had no settled place: the window stays open towards that side."""
        place = _SETTLED.search(window)
        if a.ids is not None:
            if place is None:
                return Part(a.left, a.ids, window)
            last = _SETTLED_LAST.match(window).end()
            a.ids.extend(self.merge(window[:last]))
            return Part(a.left, a.ids, window[last:])
        if place is None:
            return Part(window, b.ids, b.right)
        return Part(window[: place.start()], self.merge(window[place.start() :]) + b.ids, b.right)

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' bytes, concatenated up the tree."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _texts(column: pa.Array) -> Iterator[str]:
    for text in column:
        yield text.as_py() or ""


def encode_documents(docs: DataFrame, rank_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id with the token ``ids`` of its whole text.

    A null text counts as empty and has no tokens. Strings that name special tokens
    are ordinary text. Repeated rows stay; other columns are left out.
    """
    return _with_ids(docs, rank_path, id_column, text_column, lambda coder, ids: (ids,), [("ids", pa.list_(pa.int32()), "array<int>")])


def encoding_digests(docs: DataFrame, rank_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_documents``, but with n_tokens and SHA-256 digests of the ids and of the decoded bytes."""

    def digests(coder: TreeEncoder, ids: list[int]) -> tuple:
        listed = " ".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    columns = [("n_tokens", pa.int64(), "long"), ("ids_sha256", pa.string(), "string"), ("decoded_sha256", pa.string(), "string")]
    return _with_ids(docs, rank_path, id_column, text_column, digests, columns)


def _with_ids(docs: DataFrame, rank_path: str | None, id_column: str, text_column: str, result, columns) -> DataFrame:
    with open(rank_path or tokenizer_file(RANK_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file: under a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = [result(coder, coder.encode(text)) for text in _texts(part.column(1))]
                made = [pa.array(values, kind) for values, (_, kind, _) in zip(zip(*rows), columns)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], [id_column, *(name for name, _, _ in columns)])

    docs = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    schema = f"`{id_column}` {docs.schema[0].dataType.simpleString()}, " + ", ".join(f"{name} {kind}" for name, _, kind in columns)
    return docs.mapInArrow(encode, schema)
