"""Byte-level byte-pair encoding as a reduction over a tree, and its inverse.

Encodings of neighbouring parts form a monoid: the encoding of a joined text
follows from the two encodings. A piece is cut into halves, down to leaves of a
few bytes, and neighbours are joined by encoding anew a window around the seam,
which grows until the tokens outside it are stable.

When is a token outside stable? Merges inside one final token don't depend on
other tokens, only the order between two neighbours' merges matters for a merge
across their border, and that order is the same when the two stand alone. So a
row of tokens is the encoding of its bytes exactly if each adjacent pair,
encoded alone, gives the same pair. The window is done when this holds at both
of its ends.
"""

from __future__ import annotations

import base64
import copy
import hashlib
import re
import struct

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.token_counts import merge_symbols
from tradewind.llm.workers import Memo, kept_in_worker, per_text, slices

#: Splits a text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that no other sign follows.
LOOSE_SPACE = re.compile(r" (?!\S)")
LEAF_IDS = 4096
LEAF_BYTES = 8
UNRANKED = 1 << 60


class JoinedRanks:
    """Ranks of pairs, where the vocabulary ranks the joined bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def get(self, pair: tuple[bytes, bytes], default: int) -> int:
        return self.ranks.get(pair[0] + pair[1], default)


class ByteEncoder:
    """Encodes and decodes texts by the ranks of a ``tiktoken`` file."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        rows = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.pairs = JoinedRanks(self.ranks)
        self.pattern = regex.compile(pattern)
        self.by_space = pattern == SPLIT_PATTERN
        self.start_memos()

    def start_memos(self) -> None:
        self.short = Memo(self.merge_short, 24 << 20)
        self.stable = Memo(lambda pair: self.window(pair[0] + pair[1]) == pair, 24 << 20)
        self.packed = Memo(self.pack, 40 << 20)
        self.after_space = Memo(lambda run: self.encode_pieces(" " + run), 80 << 20)

    def for_task(self) -> ByteEncoder:
        """An encoder that shares the vocabulary and remembers nothing yet."""
        own = copy.copy(self)
        own.start_memos()
        return own

    def merge(self, data: bytes) -> tuple[bytes, ...]:
        symbols = [data[i : i + 1] for i in range(len(data))]
        merge_symbols(symbols, self.pairs)
        return tuple(s for s in symbols if s is not None)

    def merge_short(self, data: bytes) -> tuple[bytes, ...]:
        """As ``merge``: for few bytes, looking through all ranks is quicker than a heap."""
        symbols, rank_of = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        ranks = [rank_of(data[i : i + 2], UNRANKED) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < UNRANKED:
            i = ranks.index(least)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(symbols[i] + symbols[i + 1], UNRANKED)
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] + symbols[i], UNRANKED)
        return tuple(symbols)

    def window(self, data: bytes) -> tuple[bytes, ...]:
        return self.short[data] if len(data) <= 32 else self.merge(data)

    def tokens(self, data: bytes) -> tuple[bytes, ...]:
        """The encoding of a piece: a leaf's by merging, a longer one's from its halves."""
        if len(data) <= LEAF_BYTES:
            return self.short[data]
        middle = len(data) // 2
        return self.join(self.tokens(data[:middle]), self.tokens(data[middle:]))

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The encoding of two neighbours' bytes, from their encodings."""
        if self.stable[left[-1], right[0]]:
            return left + right
        start, end, step = len(left) - 1, 1, 1
        while True:
            seam = self.window(b"".join(left[start:] + right[:end]))
            left_done = start == 0 or self.stable[left[start - 1], seam[0]]
            right_done = end == len(right) or self.stable[seam[-1], right[end]]
            if left_done and right_done:
                return left[:start] + seam + right[end:]
            start = start if left_done else max(0, start - step)
            end = end if right_done else min(len(right), end + step)
            step *= 2

    def pack(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self.ranks else self.tokens(data)
        return struct.pack(f"<{len(tokens)}I", *map(self.ranks.__getitem__, tokens))

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.pattern.findall(text)))

    def encode(self, text: str) -> bytes:
        """Identifiers of ``text`` as little-endian unsigned 32-bit integers.

        The pattern always starts a piece at a space before another sign, so
        texts without other spaces are looked up from space to space.
        """
        if self.by_space and not LOOSE_SPACE.search(text):
            first, *runs = text.split(" ")
            return self.encode_pieces(first) + b"".join(map(self.after_space.__getitem__, runs))
        return b"".join(map(self.encode_pieces, slices(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for, joined up the tree."""
        n = len(ids) // 4
        if n <= LEAF_IDS:
            return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        middle = n // 2 * 4
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encoder_of(docs: DataFrame, ranks_file: str, pattern: str):
    """A function that gives a task's encoder; the driver reads and broadcasts the vocabulary, which workers keep."""
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: kept_in_worker(("byte encoder", ranks_file, pattern), lambda: ByteEncoder(shared.value, pattern)).for_task()


def encode_texts(docs: DataFrame, ranks_file: str, text_col: str = "text", into: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a column ``into``: identifiers packed as little-endian unsigned 32-bit integers.

    A null or empty text has no identifiers. An existing column ``into`` is replaced.
    Each text's identifiers are decoded again, and the job stops if that doesn't
    give the text.
    """
    encoder = encoder_of(docs, ranks_file, pattern)

    def make():
        own = encoder()

        def encode(text: str):
            ids = own.encode(text)
            if own.decode(ids) != text.encode():
                raise ValueError(f"the tokens of a text of {len(text)} characters don't decode to it")
            return (ids,)

        return encode

    return docs.withColumn(into, per_text(make, {"ids": "binary"})(F.col(text_col))["ids"])


def round_trip(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the identifiers, and return digests of both.

    One row per input row: ``id_col``, n_tokens, ids_sha256 (of the packed
    identifiers) and decoded_sha256 (of the decoded bytes). A null text counts
    as empty. Repeated rows are kept; other columns are not read.
    """
    encoder = encoder_of(docs, ranks_file, pattern)

    def make():
        own = encoder()

        def digests(text: str):
            ids = own.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

        return digests

    result = per_text(make, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})(F.col(text_col))
    return docs.select(F.col(id_col), result.alias("_digests")).select(id_col, "_digests.*")
