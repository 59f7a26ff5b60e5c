"""Byte-level BPE: encode texts to token ids and decode them.

For every prefix of a piece of text there is exactly one token with which its encoding can end.
The encoder stores that last token for each prefix and finds the next one from those before it:
a token may end a longer prefix if the pair it forms with the last token of the prefix before it
survives BPE. Walking back over the stored tokens gives the encoding. Appending bytes extends the
table exactly, and after an edit only the prefixes from the edit on are worked out again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the public .tiktoken vocabularies split a text into pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Limits of each Python worker's caches; a full cache is emptied. Pieces that come once only pass through the small one.
CACHED_PIECES, NEW_PIECES, CACHED_PAIRS = 250_000, 60_000, 300_000
TEXTS_AT_ONCE = 256


class PrefixEncoder:
    """BPE over the tokens of ``ranks`` (bytes to id), where a lower id merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._token_bytes = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())
        # every end of a token with the token's id, or -1 where it is no token itself
        self.endings = {t[i:]: -1 for t in ranks for i in range(1, len(t))} | ranks
        self._split: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}  # ids as packed 32-bit integers
        self._new_pieces: dict[str, bytes] = {}  # seen once so far

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; None if it is a single byte."""
        if token not in self._split:
            data, ranks = self.tokens[token], self.ranks
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                merges = ((ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
                rank, i = min(merges)
                if rank >= token:
                    raise ValueError(f"no merges lead to token {token}")
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._split[token] = (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
        return self._split[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when they stand side by side.

        Their merges are undone from the last one back. The pair breaks if the parts that touch
        at some moment would have merged before the next merge inside either token; of equal
        merges the leftmost comes first.
        """
        before = len(self.tokens) + 1  # merges below this rank come first
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < before:
                return False
            left_halves, right_halves = self._halves(left), self._halves(right)
            if left_halves and (left > right or not right_halves):
                before, left = left, left_halves[1]
            elif right_halves:
                before, right = right + 1, right_halves[0]
            else:
                return True

    def last_tokens(self, data: bytes, known: Iterable[int] = ()) -> list[int]:
        """The last token of each prefix of ``data``.

        ``known`` holds those of the first prefixes: the whole earlier result after bytes were
        appended, or its part before an edit.
        """
        last, endings, pairs = list(known), self.endings, self._pairs
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = endings.get(data[start:end])
                if token is None:  # no token ends with these bytes
                    break
                if token < 0:
                    continue
                if start:
                    pair = (last[start - 1], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._may_follow(*pair)
                    if not fits:
                        continue
                last.append(token)
                break
            if len(last) < end:
                raise ValueError(f"the vocabulary cannot encode the byte {data[end - 1]}")
        return last

    def encoding(self, last: list[int]) -> list[int]:
        """The tokens of the whole data whose ``last_tokens`` these are."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece of text, as packed 32-bit integers."""
        ids = self._new_pieces.pop(piece, None)
        if ids is not None:
            if len(self._pieces) >= CACHED_PIECES:
                self._pieces.clear()
            self._pieces[piece] = ids
            return ids
        data = piece.encode()
        whole = self.ranks.get(data)  # a piece that is a token stays whole
        ids = array("i", [whole] if whole is not None else self.encoding(self.last_tokens(data))).tobytes()
        if len(self._new_pieces) >= NEW_PIECES:
            self._new_pieces.clear()
        if len(data) <= 64:
            self._new_pieces[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known, new = self._pieces.get, self.encode_piece
        pieces = _splitter(text.isascii()).findall(text)
        return np.frombuffer(b"".join([known(p) or new(p) for p in pieces]), np.int32)

    def decode_lists(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._token_bytes.take(ids.values))
        return pc.binary_join(tokens, b"")


@lru_cache
def _splitter(ascii_only: bool) -> re.Pattern | regex.Pattern:
    """The compiled split pattern; the standard library splits ASCII texts by the same rules in half the time."""
    if not ascii_only:
        return regex.compile(SPLIT_PATTERN)
    in_class = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z0-9]")
    return re.compile(in_class.replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PrefixEncoder:
    with open(vocabulary, "rb") as lines:
        return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def default_vocabulary() -> str:
    """A multilingual vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded(text: Column, vocabulary: str) -> Column:
    """A text's ``token_ids`` and ``decoded``, the bytes they decode to; both are empty for a null or empty text.

    ``vocabulary`` is the path of a .tiktoken rank file that every executor can open. One function gives
    both fields, as Spark would run a function for the ids once more for their bytes.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(vocabulary), []
        for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
            ids = [encoder.encode(t.as_py() or "") for t in texts[start : start + TEXTS_AT_ONCE]]
            ends = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            parts.append(pa.StructArray.from_arrays([ids, encoder.decode_lists(ids)], ["token_ids", "decoded"]))
        return pa.concat_arrays(parts)

    return encode(text)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes they decode to, to every row.

    Columns of these names are replaced; all others stay. Special tokens are never made: their
    strings are ordinary text. An empty table gives an empty result.
    """
    vocabulary = vocabulary or default_vocabulary()
    both = encoded(F.col(text_column), vocabulary)
    return docs.withColumns({"token_ids": both["token_ids"], "decoded": both["decoded"]})
