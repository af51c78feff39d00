"""Ranked search for texts that share rare terms with a query.

Each task holds its texts in blocks. A block has a posting list for each query term: the
texts with the term in order, and the term's impact on each. A sparse table over the lists
answers range-maximum queries, so the impacts' maxima over any interval of texts, summed
over a query's terms, bound the score of every text in it. A query starts with the whole
block and takes the intervals with the highest bounds first. Each is split at the text with
the greatest single impact, which is scored, and what is left on both sides gets its own
bound. Intervals that can't reach the query's best scores so far are never opened.

Only a task's best texts of each query leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.decontamination import words_of
from tradewind.llm.workers import slices

#: Term counts in a text weigh less the more there are; a text's length counts by 75 % against the mean.
SATURATION = 1_000_000_000
LENGTH_PERCENT = 75
BLOCK_POSTINGS = 500_000
BLOCK_TEXTS = 8_192
#: Intervals of a query that are split at once.
AT_ONCE = 24


def term_counts(text: str | None) -> Counter:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case, with their numbers."""
    counts: Counter = Counter()
    for part in slices(text or ""):
        counts.update(words_of(part))
    return counts


def log2_floor(n: int) -> np.ndarray:
    """The exponent of the greatest power of two up to each number below ``n``; 0 for 0."""
    return np.maximum(np.frexp(np.arange(n, dtype=np.float64))[1] - 1, 0)


class Block:
    """Posting lists of some texts, with a sparse table for the greatest impact in any range of a list."""

    def __init__(self, ids: list[int], terms: list[np.ndarray], impacts: list[np.ndarray]):
        self.ids, self.size = ids, len(ids)
        place = np.repeat(np.arange(self.size), [len(t) for t in terms])
        keys = np.concatenate(terms) * self.size + place
        order = np.argsort(keys, kind="stable")
        # One posting without impact at the end stands for an empty range.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.place = np.append(place[order], 0)
        self.impact = np.append(np.concatenate(impacts)[order], 0)
        longest = int(np.bincount(np.concatenate(terms)).max(initial=1))
        greatest = [np.arange(len(self.keys), dtype=np.int32)]
        while 2 << (len(greatest) - 1) <= longest:
            half, last = 1 << (len(greatest) - 1), greatest[-1]
            a, b = last[:-half], last[half:]
            greatest.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.starts = np.cumsum([0] + [len(level) for level in greatest[:-1]])
        self.greatest = np.concatenate(greatest)
        self.level = log2_floor(longest + 1)

    def bound(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of posting ranges, one for each term: the sum of greatest impacts, and the text of the greatest."""
        level = self.level[high - low]
        start = self.starts[level]
        empty = low == high
        a = self.greatest[start + np.where(empty, 0, low)]
        b = self.greatest[start + np.where(empty, 0, high - (1 << level))]
        at = np.where(self.impact[a] >= self.impact[b], a, b)
        values = np.where(empty, 0, self.impact[at] * weights)
        return values.sum(axis=1), self.place[at[np.arange(len(at)), values.argmax(axis=1)]]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The ``top`` best (negative score, id) of ``best`` and this block's texts."""
        low, high = np.searchsorted(self.keys, [terms * self.size, (terms + 1) * self.size])
        there = high > low
        if not there.any():
            return best
        first, weights, low, high = terms[there] * self.size, weights[there], low[None, there], high[None, there]
        bounds, splits = self.bound(low, high, weights)
        while len(bounds):
            go = np.argpartition(-bounds, AT_ONCE)[:AT_ONCE] if len(bounds) > AT_ONCE else np.arange(len(bounds))
            texts = splits[go]
            at = np.searchsorted(self.keys, first + texts[:, None])
            hit = self.keys[at] == first + texts[:, None]
            scores = (self.impact[at] * hit) @ weights
            best = sorted(best + [(-int(score), self.ids[text]) for score, text in zip(scores, texts)])[:top]
            new_low, new_high = np.concatenate([low[go], at + hit]), np.concatenate([at, high[go]])
            new_bounds, new_splits = self.bound(new_low, new_high, weights)
            # An equal score may still win by its id.
            least = max(1, -best[-1][0]) if len(best) == top else 1
            rest, kept = bounds >= least, new_bounds >= least
            rest[go] = False
            low, high = np.concatenate([low[rest], new_low[kept]]), np.concatenate([high[rest], new_high[kept]])
            bounds, splits = np.concatenate([bounds[rest], new_bounds[kept]]), np.concatenate([splits[rest], new_splits[kept]])
        return best


def query_blocks(queries: DataFrame, item_col: str, text_col: str, most_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The queries' ids and texts in blocks of about ``most_bytes`` of text; texts of one id are joined."""
    items = queries.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // most_bytes) + 1
    joined = items.groupBy("item").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    for k in range(n):
        yield sorted(tuple(row) for row in joined.where(F.pmod(F.xxhash64("item"), F.lit(n)) == k).collect())


def count_texts(texts: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """The number of texts with terms, the number of terms in all of them, and for each term of ``vocabulary`` the texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = vocabulary.value
        holding, n_texts, n_terms = np.zeros(len(number_of), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                n_texts += bool(counts)
                n_terms += counts.total()
                holding[[number_of[term] for term in counts.keys() & number_of.keys()]] += 1
        known = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(known, [-2, -1]), "n": np.append(holding[known], [n_texts, n_terms])})

    found = {row["term"]: row["n"] for row in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    holding = np.array([found.get(term, 0) for term in range(len(vocabulary.value))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def best_texts(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    query_col: str = "text",
    most_bytes: int = 8 << 20,
) -> DataFrame:
    """The ``top`` texts of each query: ``item_col``, rank (from 1), ``id_col`` and score (above 0).

    A term adds its weight, which grows with its rarity, times its saturated count in the
    text, once for each time that the query holds it. Equal scores rank by id. All
    arithmetic but the weights' logarithm is in whole numbers. A null or empty text has no
    terms; a query without terms, or with none that a text holds, has no rows. Rows of one
    query id are taken as one query with all their texts, and those without id or text
    are left out. Ids of ``docs`` are whole numbers; if one is repeated, each row ranks.

    The queries are broadcast, ``most_bytes`` of text at a time; each such block reads the texts twice,
    once to count the terms.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = []
    for items in query_blocks(queries, item_col, query_col, most_bytes):
        wanted = [term_counts(text) for _, text in items]
        number_of = {term: number for number, term in enumerate(sorted({term for terms in wanted for term in terms}))}
        vocabulary = context.broadcast(number_of)
        n_texts, n_terms, holding = count_texts(texts, vocabulary)
        weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        known = [[number_of[term] for term in terms] for terms in wanted]
        shared = context.broadcast([(np.array(t, np.int64), np.array(list(terms.values()), np.int64) * weight[t]) for t, terms in zip(known, wanted)])

        def search(batches: Iterator[pa.RecordBatch], vocabulary=vocabulary, shared=shared, n_texts=n_texts, n_terms=n_terms) -> Iterator[pa.RecordBatch]:
            number_of, wanted = vocabulary.value, shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in wanted]
            ids, terms, impacts = [], [], []

            def search_block() -> None:
                block = Block(ids, terms, impacts)
                for at, (own, weights) in enumerate(wanted):
                    if len(own):
                        best[at] = block.search(own, weights, best[at], top)
                for held in (ids, terms, impacts):
                    held.clear()

            held = 0
            for batch in batches:
                for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                    counts = term_counts(text.as_py())
                    found = [(number, counts[term]) for term, number in number_of.items() if term in counts] if len(counts) > len(number_of) else [(number_of[term], n) for term, n in counts.items() if term in number_of]
                    if not found:
                        continue
                    own, n = np.array(found, np.int64).T
                    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts.total() * n_texts // n_terms
                    ids.append(id_), terms.append(own), impacts.append(SATURATION * n // (1000 * n + 8 * length))
                    held += len(own)
                    if held >= BLOCK_POSTINGS or len(ids) >= BLOCK_TEXTS:
                        search_block()
                        held = 0
            if ids:
                search_block()
            rows = [(at, id_, -score) for at, found in enumerate(best) for score, id_ in found if score < 0]
            at, found, scores = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (at, found, scores)], names=["query", "id", "score"])

        names = docs.sparkSession.createDataFrame([(at, item) for at, (item, _) in enumerate(items)], "query long, item string")
        parts.append(texts.mapInArrow(search, "query long, id long, score long").join(F.broadcast(names), "query").select("item", "id", "score"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select(F.col("item").cast(queries.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")
    )
