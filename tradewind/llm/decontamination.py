"""Finding benchmark passages in training texts.

The benchmark's windows of consecutive words are kept as a sorted table of hashes, which
every worker gets. Each text is scanned once: the hashes of all its windows come
from a rolling sum over word hashes, those in the table are verified by a second hash,
made in another way, and the words under verified windows are marked. Together the
two have 96 bits, so a false match isn't to be expected in any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradewind.llm.workers import per_text, slices

#: A-Z become a-z; all ASCII signs but letters and digits become spaces.
WORD_BYTES = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolled(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """The hash of the window of ``size`` words that starts at each word.

    Windows of twice the width, or one word more, come from those before.
    """
    out, width = hashes, 1
    for bit in f"{size:b}"[1:]:
        out = out[:-width] * np.uint64(pow(base, width, 1 << 64)) + out[width:]
        width *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(base) + hashes[width:]
            width += 1
    return out


def checks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Second hashes, of 32 bits, of the windows of ``size`` words."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (rolled(mixed, size, BASES[1]) >> np.uint64(32)).astype(np.uint32)


class WindowSet:
    """The windows of benchmark items, looked up by their hashes: 16 bytes for each window, and the items' ids."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        found = [(item, words) for item, text in items if (words := words_of(text))]
        self.names = [item for item, _ in found]
        sizes = np.array([len(words) for _, words in found], np.int64)
        hashes = word_hashes([word for _, words in found for word in words])
        starts, item_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(found), dtype=np.uint32), sizes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(hashes))  # words from here to the item's end
        #: For each window length: sorted hashes, and the second hash and item of each.
        self.tables = {}
        for size in np.unique(np.minimum(sizes, width)).tolist():
            at = np.flatnonzero(left >= size) if size == width else starts[sizes == size]
            key = rolled(hashes, size, BASES[0])[at]
            order = np.argsort(key, kind="stable")
            self.tables[size] = key[order], checks(hashes, size)[at][order], item_of[at][order]
        # One mark for each value of a hash's upper 22 bits; only the few windows that pass are searched for.
        self.seen = {size: np.zeros(1 << 22, bool) for size in self.tables}
        for size, (key, _, _) in self.tables.items():
            self.seen[size][key >> np.uint64(42)] = True

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the word spans under occurring windows, and the items they belong to."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        start, carried = 0, []
        for part in slices(text):
            words = carried + words_of(part)
            self.scan_words(words, start, spans, found)
            # The next part's first windows begin among this part's last words.
            carried = words[max(0, len(words) - max(self.tables, default=1) + 1) :]
            start += len(words) - len(carried)
        return start + len(carried), merged(spans), found

    def scan_words(self, words: list[bytes], start: int, spans: list, found: set) -> None:
        if not words or not self.tables:
            return
        hashes = word_hashes(words)
        for size, (keys, second, item_of) in self.tables.items():
            if size > len(words):
                continue
            own = rolled(hashes, size, BASES[0])
            at = np.flatnonzero(self.seen[size][own >> np.uint64(42)])
            first, last = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], "right")
            if (last > first).any():
                check = checks(hashes, size)
                for i, a, b in zip(at.tolist(), first.tolist(), last.tolist()):
                    if (same := second[a:b] == check[i]).any():
                        found.update(self.names[item] for item in np.unique(item_of[a:b][same]).tolist())
                        spans.append((start + i, start + i + size))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ``spans`` as separate spans in ascending order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def blocks_of(benchmark: DataFrame, item_col: str, text_col: str, most_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``most_bytes`` of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // most_bytes) + 1
    if n == 1:
        yield [tuple(row) for row in items.collect()]
        return
    for k in range(n):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    words_per_hit: int = 20,
    most_bytes: int = 100 << 20,
) -> DataFrame:
    """Where benchmark passages occur in texts: one row per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. A window is ``width`` consecutive words of an item; an item of
    fewer words, but at least one, is one window. Returns ``id_col``, n_words,
    n_hit (words inside an occurrence of any window), spans (of those words,
    end exclusive), items (ids as strings, sorted) and contaminated: some words
    are hit, and at least one in ``words_per_hit``.

    A null or empty text has no words. Benchmark rows without id or text are
    left out, and rows of one item id count as one item. An empty benchmark
    hits nothing.

    The windows are broadcast while the benchmark has up to ``most_bytes`` of
    text, which takes some three times as much memory in each worker. A larger one is taken in
    blocks of that size, each scanning the texts once, and the blocks' spans are
    united. Repeated documents stay, each with its result.
    """
    parts = []
    for items in blocks_of(benchmark, item_col, text_col, most_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet(items, width))

        def make(shared=shared):
            windows = shared.value

            def scan(text: str):
                n, spans, found = windows.scan(text)
                return n, spans, sorted(found)

            return scan

        hits = per_text(make, {"n_words": "long", "spans": "array<array<long>>", "items": "array<string>"})
        parts.append(docs.select(F.col(id_col), F.xxhash64(text_col).alias("_text"), hits(F.col(text_col)).alias("_hits")).select(id_col, "_text", "_hits.*"))
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        # Equal rows come together here, as often as there are parts and copies.
        copies = F.explode(F.sequence(F.lit(1), (F.count("*") / len(parts)).cast("int")))
        found = found.groupBy(id_col, "_text").agg(
            copies.alias("_copy"),
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    # Words in the union of the spans: each adds what lies beyond the furthest end so far.
    n_hit = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda so, span: F.struct(
            (so["n"] + F.greatest(F.lit(0), span[1] - F.greatest(span[0], so["upto"]))).alias("n"),
            F.greatest(so["upto"], span[1]).alias("upto"),
        ),
        lambda so: so["n"],
    )
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
        .select(id_col, "n_words", "n_hit", "spans", "items", "contaminated")
    )
