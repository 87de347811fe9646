"""Byte-pair encoding and decoding of whole texts by forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never be
merged, so the text may be cut between them.  The fragments are short and repeat
often: each distinct one is encoded once per task, and a text's ids are the
fragments' ids in order.

A cut must also leave the tokenizer's own splitting into words as it is.  That
splitting looks past white space and treats a leading apostrophe apart, so no cut
follows white space or precedes an apostrophe or the middle of a character.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.llm.fragments import FragmentEncoder
from landfall.llm.texts import frees_memory, in_chunks

WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")
PIECE_BYTES = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id of a tokenizer file stands for; unused ids stand for none."""
    content, letters = json.loads(definition), byte_letters()
    tokens = {i: bytes(letters[c] for c in token) for token, i in content["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decoded(ids: bytes, bytes_of: list[bytes]) -> str:
    """The text of packed ids, with special tokens written out and broken characters replaced."""
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class ByteTokenizer(FragmentEncoder):
    """A byte-level tokenizer with its forced boundaries and the bytes of every id, found once and sent along."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.bytes_of = token_bytes(self.definition)
        forced = np.ones((256, 256), bool)
        for token in self.bytes_of:
            for left, right in zip(token, token[1:]):
                forced[left, right] = False
        forced[[*range(9, 14), *range(28, 33)], :] = False
        forced[:, ord("'")] = False
        forced[:, 0x80:0xC0] = False
        self.forced = forced.ravel()
        wide = forced.copy()
        wide[0x80:, :] = False
        self.forced_after_ascii = wide.ravel()

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("bytes_of", "forced", "forced_after_ascii")} | super().__getstate__()

    def fragments(self, text: str) -> Iterator[list[bytes]]:
        """The text's fragments in lists of about a megabyte."""
        data = text.encode()
        forced = self.forced_after_ascii if WIDE_SPACE.search(text) else self.forced
        values = np.frombuffer(data, np.uint8)
        start, pending = 0, []
        for low in range(0, len(data), PIECE_BYTES):
            piece = values[low : low + PIECE_BYTES + 1].astype(np.uint16)
            for cut in (np.flatnonzero(forced[piece[:-1] * 256 + piece[1:]]) + low + 1).tolist():
                pending.append(data[start:cut])
                start = cut
            if pending:
                yield pending
                pending = []
        if start < len(data):
            yield [data[start:]]


def encode_column(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (an empty binary).  Special tokens written in
    a text become their ids; none are added.
    """
    tokenizer = SparkSession.active().sparkContext.broadcast(ByteTokenizer(tokenizer_path))

    @F.pandas_udf("binary")
    @frees_memory
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for texts in in_chunks(["" if t is None else t for t in batch]):
                yield pd.Series(tokenizer.value.encode(texts), dtype=object)
        tokenizer.value.release()

    return encode(text)


def decode_column(ids: Column | str, tokenizer_path: str) -> Column:
    """Texts of packed token ids; null ids give an empty text."""
    bytes_of = SparkSession.active().sparkContext.broadcast(ByteTokenizer(tokenizer_path).bytes_of)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decoded(b"" if i is None else i, bytes_of.value) for i in ids], dtype=object)

    return decode(ids)


def round_trip_column(text: Column | str, tokenizer_path: str) -> Column:
    """``ids`` as of ``encode_column`` and ``decoded``, the text that they stand for, in one pass."""
    tokenizer = SparkSession.active().sparkContext.broadcast(ByteTokenizer(tokenizer_path))

    @F.pandas_udf("struct<ids: binary, decoded: string>")
    @frees_memory
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in in_chunks(["" if t is None else t for t in batch]):
                ids = tokenizer.value.encode(texts)
                yield pd.DataFrame({"ids": ids, "decoded": [decoded(i, tokenizer.value.bytes_of) for i in ids]})
        tokenizer.value.release()

    return both(text)
