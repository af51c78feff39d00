"""Quality of texts by a factorisation machine.

A text is described by its hashed words, by statistics of its structure (shares of
capitals, digits and signs, repeated lines and words, lengths) and by columns of
metadata. The machine adds a weight for each feature and one for each pair of
features, where a pair's weight is the product of two short vectors. By the
sum-of-squares identity the pairs' sum takes time in proportion to the features:
half of (sum of vectors) squared less the sum of squared vectors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.workers import Memo, per_text

BUCKETS = 1 << 14
RANK = 8
#: Labelled texts that the machine learns from, at most; they are chosen by a hash of their id.
LABELLED_TEXTS = 8_000
EPOCHS = 12
#: The bytes of each kind, whose shares of a text are features.
KINDS = [re.compile(kind) for kind in (rb"[A-Z]", rb"[a-z]", rb"[0-9]", rb"[ \t]", rb"[\n\r]", rb"[.,;:]", rb"[!?]", rb"[#$%&*+=@^_~|<>{}\\/\[\]]", rb"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")]
IS_KIND = np.array([[bool(kind.fullmatch(bytes([b]))) for kind in KINDS] for b in range(256)], np.float64)
N_STATISTICS = len(KINDS) + 8


def bucket_of(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


def statistics(text: str, words: Counter) -> np.ndarray:
    """Numbers between 0 and about 3 that describe a text's structure; all are 0 for an empty one."""
    if not text:
        return np.zeros(N_STATISTICS)
    kinds = np.zeros(256)
    for start in range(0, len(text), 1 << 20):
        part = text[start : start + (1 << 20)].encode("utf-8", "surrogatepass")
        kinds += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
    n_words, n_lines = max(1, words.total()), text.count("\n") + 1
    lines = Counter(text.split("\n")) if n_lines > 1 else {text: 1}
    letters = len(text) - kinds[32] - kinds[10]
    shape = [
        np.log1p(len(text)) / 5,
        np.log1p(letters / n_words),
        np.log1p(len(text) / n_lines) / 3,
        len(words) / n_words,
        max(words.values(), default=0) / n_words,
        1 - len(lines) / n_lines,
        sum(n for word, n in words.items() if word.isalpha()) / n_words,
        sum(n for word, n in words.items() if len(word) == 1) / n_words,
    ]
    return np.concatenate([3 * np.sqrt(kinds @ IS_KIND / kinds.sum()), shape])


class Describer:
    """Features of a text: numbers of hashed words with their weights, and then the statistics and metadata."""

    def __init__(self):
        self.bucket_of = Memo(bucket_of, 32 << 20)

    def describe(self, text: str, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
        words = Counter(text.split())
        buckets = np.fromiter(map(self.bucket_of.__getitem__, words), np.int64, len(words))
        counts = np.sqrt(np.fromiter(words.values(), np.float64, len(words)))
        known = [np.log1p(abs(x)) / 5 if x is not None and np.isfinite(x) else 0.0 for x in metadata]
        rest = np.concatenate([statistics(text, words), known])
        length = np.sqrt((counts * counts).sum()) or 1.0
        return np.concatenate([buckets, BUCKETS + np.arange(len(rest))]), np.concatenate([counts / length, rest]).astype(np.float32)


class FactorisationMachine:
    """Weights of features and, by the vectors' products, of pairs of features."""

    def __init__(self, n_features: int, seed: int = 3):
        self.constant = 0.0
        self.single = np.zeros(n_features, np.float32)
        self.vectors = (np.random.default_rng(seed).standard_normal((n_features, RANK)) * 0.03).astype(np.float32)

    def value(self, features: np.ndarray, x: np.ndarray) -> float:
        scaled = self.vectors[features] * x[:, None]
        total = scaled.sum(axis=0)
        return float(self.constant + self.single[features] @ x + (total @ total - np.vdot(scaled, scaled)) / 2)

    def train(self, rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, batch: int = 128, rate: float = 0.02, damping: float = 2e-5) -> None:
        """Logistic regression by Adam over shuffled batches, with a falling rate."""
        random = np.random.default_rng(4)
        share = min(1 - 1e-3, max(1e-3, good.mean()))
        self.constant = float(np.log(share / (1 - share)))
        table = np.hstack([self.single[:, None], self.vectors])
        first, second = np.zeros_like(table), np.zeros_like(table)
        steps, step = EPOCHS * -(-len(rows) // batch), 0
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                step += 1
                chosen = order[start : start + batch]
                features = np.concatenate([rows[i][0] for i in chosen])
                x = np.concatenate([rows[i][1] for i in chosen])[:, None]
                sizes = np.array([len(rows[i][0]) for i in chosen])
                starts, row_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chosen)), sizes)
                scaled = table[features] * x
                total = np.add.reduceat(scaled, starts)
                squares = np.add.reduceat(scaled[:, 1:] ** 2, starts)
                value = self.constant + total[:, 0] + ((total[:, 1:] ** 2) - squares).sum(axis=1) / 2
                off = (1 / (1 + np.exp(-value)) - good[chosen]) / len(chosen)
                slope = np.hstack([np.ones_like(x), total[row_of, 1:] - scaled[:, 1:]]) * x * off[row_of, None]
                gradient = np.stack([np.bincount(features, column, len(table)) for column in slope.T], axis=1) + damping * table
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                now = rate * (1 - step / (steps + 1))
                table -= (now * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
                self.constant -= now * float(off.sum())
        self.single, self.vectors = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1:])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.7,
) -> Column:
    """A column expression for ``docs``: a struct of score, from 0 to 1, and predicted, 1 from ``threshold`` on.

    ``labels`` has ``id_col`` and quality (0 or 1, 1 is good) of the texts to learn
    from; ``LABELLED_TEXTS`` of them are used. ``metadata`` names numeric columns of
    ``docs`` that are features too; a null or non-finite number counts as 0. A null or
    empty text has no words and all statistics 0, and is scored like any other.
    Without labels every score is 0.5, and with labels of one class only, close to that class.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("_id"), "quality")
    # The limit bounds what is broadcast and what the driver gathers.
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_TEXTS)
    numbers = F.array(*[F.col(name).cast("double") for name in metadata]).cast("array<double>")

    def describe_all(texts: pa.Array, numbers: pa.Array, describer: Describer):
        for text, row in zip(texts, numbers):
            yield describer.describe(text.as_py() or "", row.as_py())

    def described(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        describer = Describer()
        for texts, numbers in batches:
            found = [(f.astype(np.uint16).tobytes(), x.tobytes()) for f, x in describe_all(texts, numbers, describer)]
            yield pa.StructArray.from_arrays([pa.array([f for f, _ in found], pa.binary()), pa.array([x for _, x in found], pa.binary())], names=["f", "x"])

    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), numbers.alias("_numbers"))
        .join(F.broadcast(known), "_id")
        .select("_id", F.arrow_udf(described, "f binary, x binary")("_text", "_numbers").alias("d"), "quality")
        .collect()
    )
    rows.sort(key=lambda row: row["_id"])
    machine = FactorisationMachine(BUCKETS + N_STATISTICS + len(metadata))
    if rows:
        machine.train([(np.frombuffer(r["d"]["f"], np.uint16).astype(np.int64), np.frombuffer(r["d"]["x"], np.float32)) for r in rows], np.array([r["quality"] for r in rows], float))
    else:
        machine.vectors[:] = 0
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        describer, own = Describer(), shared.value
        for texts, numbers in batches:
            values = np.array([own.value(f, x) for f, x in describe_all(texts, numbers, describer)], float)
            p = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
            yield pa.StructArray.from_arrays([pa.array(p), pa.array((p >= threshold).astype(np.int32))], names=["score", "predicted"])

    return F.arrow_udf(score, "score double, predicted int")(F.col(text_col), numbers)
