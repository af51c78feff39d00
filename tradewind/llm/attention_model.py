"""Probability of texts under a causal self-attention model over subwords.

Each word is cut into the subwords of a byte-pair vocabulary, and the model predicts every
subword from those before it, in two steps: a group of classes, and then a class of it. A frequent
subword is a class by itself. Rare ones share classes, within which they are told apart by how often
they occur. So the probabilities of all subwords add up to 1.

The model is trained where the texts are, on every subword of every training text. Each round has
its own part of the texts. In a round the tasks start from the same weights, learn from their own
texts in numpy, and the weights that they reach are averaged.

Beside it stands a plain model by word counts. Frequent words' counts are broadcast, up to a fixed
number of words, and the others are joined.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.workers import kept_in_worker, slices
from tradewind.session import checkpointed

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b""  # the end of a text; no word is empty
HALF = 8
WIDTH = 24
#: Subwords that the model tells apart in what came before; the rarer ones look alike there.
INPUTS = 4096
#: Groups of classes, and classes in each. All but the last group's hold one subword each.
GROUPS = 24
CLASSES = GROUPS * GROUPS
SINGLE = CLASSES - GROUPS
#: Windows scored or learned from at once.
AT_ONCE = 512
#: Characters of the texts that are cut into words together, and whose windows are mixed for learning.
LOT = 1 << 22
#: How far weights move in each round of learning.
RATES = (0.15, 0.08)
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1


def words_of(text: str) -> list[bytes]:
    """One text's words in order; ``distinct_words`` finds the same ones for many texts."""
    return [word for part in slices(text) for word in part.encode().translate(LOWER).split()]


def lots_of(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, some at a time; a longer text than ``LOT`` is alone or the last of its lot."""
    lot, held = [], 0
    for text in texts:
        lot.append(text or "")
        held += len(lot[-1])
        if held >= LOT or len(lot) >= LOT // 64:
            yield lot
            lot, held = [], 0
    if lot:
        yield lot


def distinct_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts' distinct words, the number of each word of the texts among them, and how many words each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.not_equal(words, "")  # space at a text's ends leaves empty ones
    numbered = words.filter(full).dictionary_encode()
    sizes = np.bincount(text.filter(full).to_numpy(zero_copy_only=False), minlength=len(texts))
    return numbered.dictionary.cast(pa.large_binary()).to_pylist(), numbered.indices.to_numpy(), sizes


class SubwordCutter:
    """Numbers of the subwords of words, by a ``tiktoken`` ranks file; a text's end has the number after the last."""

    def __init__(self, ranks_file: bytes):
        import tiktoken

        rows = (line.split() for line in ranks_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.end = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("subwords", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={})

        pieces = self.encoding.decode_tokens_bytes(list(range(self.end)))
        self.starts_word = np.array([piece.startswith(b" ") for piece in pieces])

    def cut(self, words: list[bytes]) -> np.ndarray:
        """The words' subwords in order, each word with a space before it."""
        if not words:
            return np.zeros(0, np.int64)
        return self.encoding.encode_to_numpy((b" " + b" ".join(words)).decode()).astype(np.int64)

    def cut_texts(self, distinct: list[bytes], numbers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of texts given by ``distinct_words``, and how many each text has."""
        found = self.cut(distinct)
        # A space is only where a word starts, so the words' subwords can be told apart.
        starts = np.append(np.flatnonzero(self.starts_word[found]), len(found))
        lengths = np.diff(starts)[numbers]
        ends = np.append(0, np.cumsum(lengths))
        places = np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], lengths)
        return found[places], np.diff(ends[np.append(0, np.cumsum(sizes))])


def cutter_for(docs: DataFrame, ranks_file: str) -> Callable[[], SubwordCutter]:
    """A function that gives a task's cutter; the driver reads and broadcasts the vocabulary."""
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: kept_in_worker(("subword cutter", ranks_file), lambda: SubwordCutter(shared.value))


class Subwords:
    """Each subword's input and class, and the logarithm of its share of the class, from how often it occurs."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        weight = counts + SMOOTHING
        self.input = np.minimum(rank, INPUTS - 1)
        # The rare ones are cut into classes of about the same weight, from frequent to rare.
        rare = np.cumsum(weight[order][SINGLE:])
        later = np.minimum((CLASSES - SINGLE) * (rare - rare[:1] / 2) / rare[-1:], CLASSES - SINGLE - 1).astype(np.int64)
        self.of_class = np.concatenate([np.arange(min(SINGLE, len(counts))), SINGLE + later])[rank]
        total = np.bincount(self.of_class, weight, CLASSES)
        self.share = np.log(weight / total[self.of_class])
        self.class_share = np.maximum(total, SMOOTHING) / np.maximum(total, SMOOTHING).sum()


EVERY = slice(None)
#: Logits end here, so that sums of their exponentials stay within single precision.
GREATEST = 60


def order_by_row(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct inputs in ``rows``, the order that sorts them, and where each starts in it."""
    rows = rows.ravel().astype(np.uint16)  # short numbers are sorted by counting
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], order, starts


def row_sums(by_row: tuple[np.ndarray, np.ndarray, np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the sum of ``values`` at each."""
    rows, order, starts = by_row
    ordered = values.reshape(len(order), -1).take(order, axis=0)
    # As complex numbers two neighbours are added at once.
    pairs = ordered.view(np.result_type(ordered, np.complex64))
    return rows, np.add.reduceat(pairs, starts).view(ordered.dtype)


def last_sums(values: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which a product gives sooner than numpy's own sum."""
    return values @ np.ones(values.shape[-1], values.dtype)


def exponentials(logits: np.ndarray) -> np.ndarray:
    """Exponentials in place, as the 64th powers of a series' first terms: plain products take half of the time."""
    np.clip(logits, -GREATEST, GREATEST, out=logits)
    logits *= 1 / 64
    series = logits * 0.5
    series += 1
    logits *= series
    logits += 1
    for _ in range(6):
        np.multiply(logits, logits, out=logits)
    return logits


def softmax(logits: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Probabilities along the last axis, in place; 0 where ``seen`` is 0."""
    exponentials(logits)
    if seen is not None:
        logits *= seen
    logits *= (1 / last_sums(logits))[..., None]
    return logits


class AttentionModel:
    """One layer of self-attention over a window of two halves; the second half's successors are predicted."""

    def __init__(self, class_share: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        table = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        share = class_share.reshape(GROUPS, GROUPS)
        self.weights = {name: table(INPUTS, WIDTH) for name in ("query", "key", "value", "own")}
        self.weights |= {"near": np.zeros(2 * HALF, np.float32), "group": table(WIDTH, GROUPS), "member": table(GROUPS, WIDTH, GROUPS)}
        self.weights |= {"group_bias": np.log(share.sum(axis=1)).astype(np.float32), "member_bias": np.log(share).astype(np.float32)}
        distance = HALF + np.arange(HALF)[:, None] - np.arange(2 * HALF)
        self.seen = (distance >= 0).astype(np.float32)
        self.distance = np.maximum(distance, 0)

    def attend(self, windows: np.ndarray):
        """What each second-half position gathers from itself and those before it, and what the gradients need."""
        w, now = self.weights, windows[:, HALF:]
        query, key, value = w["query"].take(now, axis=0), w["key"].take(windows, axis=0), w["value"].take(windows, axis=0)
        scores = query @ key.transpose(0, 2, 1)
        scores += w["near"][self.distance]
        weight = softmax(scores, self.seen)
        return weight @ value + w["own"].take(now, axis=0), (query, key, value, weight)

    def predict(self, hidden: np.ndarray, classes: np.ndarray):
        """Probabilities of the groups, and of the members of each position's group.

        Positions are in the order of their class's group. Also returns this order, what
        was gathered there, the members, and each group that occurs with its part of the positions.
        """
        w, groups = self.weights, (classes // GROUPS).astype(np.uint8)
        order = np.argsort(groups, kind="stable")
        hidden, members = hidden.take(order, axis=0), classes.take(order) % GROUPS
        ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
        parts = [(g, slice(start, end)) for g, (start, end) in enumerate(pairwise([0, *ends])) if end > start]
        of_group = hidden @ w["group"]
        of_group += w["group_bias"]
        of_member = w["member_bias"].take(groups.take(order), axis=0)
        for g, part in parts:
            of_member[part] += hidden[part] @ w["member"][g]
        return softmax(of_group), softmax(of_member), order, hidden, members, parts

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> dict[str, tuple]:
        """Slopes of the mean negative logarithm of probability, as the rows of each table that have any, and these."""
        w, n = self.weights, classes.size
        attended, (query, key, value, weight) = self.attend(windows)
        d_group, d_member, order, hidden, members, parts = self.predict(attended.reshape(-1, WIDTH), classes.ravel())
        d_member.ravel()[np.arange(0, n * GROUPS, GROUPS) + members] -= 1
        d_member *= 1 / n
        for g, part in parts:
            d_group[part, g] -= 1
        d_group *= 1 / n
        ordered = d_group @ w["group"].T
        d_members, d_biases, one = [], [], np.ones(n, hidden.dtype)
        for g, part in parts:
            d_members.append(hidden[part].T @ d_member[part])
            d_biases.append(one[part] @ d_member[part])
            ordered[part] += d_member[part] @ w["member"][g].T
        d_hidden = np.empty_like(attended)
        d_hidden.reshape(-1, WIDTH)[order] = ordered
        d_scores = d_hidden @ value.transpose(0, 2, 1)
        d_scores -= last_sums(d_scores * weight)[..., None]
        d_scores *= weight
        near = np.bincount(self.distance.ravel(), (np.ones(len(windows), hidden.dtype) @ d_scores.reshape(len(windows), -1)), 2 * HALF)
        now, any_place = order_by_row(windows[:, HALF:]), order_by_row(windows)
        groups = [g for g, _ in parts]
        return {
            "group": (EVERY, hidden.T @ d_group),
            "group_bias": (EVERY, one @ d_group),
            "member": (groups, np.stack(d_members)),
            "member_bias": (groups, np.stack(d_biases)),
            "query": row_sums(now, d_scores @ key),
            "key": row_sums(any_place, d_scores.transpose(0, 2, 1) @ query),
            "value": row_sums(any_place, weight.transpose(0, 2, 1) @ d_hidden),
            "own": row_sums(now, d_hidden),
            "near": (EVERY, near.astype(w["near"].dtype)),
        }

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """Steps over batches of windows and their successors' classes, shorter for weights that moved much; returns their number."""
        moved = {name: np.zeros_like(table) for name, table in self.weights.items()}
        step = 0
        for step, (windows, classes) in enumerate(batches, 1):
            for name, (rows, slope) in self.gradients(windows, classes).items():
                so_far = moved[name][rows] + slope * slope
                moved[name][rows] = so_far
                slope *= np.float32(rate)
                slope /= np.sqrt(so_far) + np.float32(1e-8)
                self.weights[name][rows] -= slope
        return step

    def log_probabilities(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """For each second-half position of the windows, the logarithm of its successor's class's probability."""
        of_group, of_member, order, _, members, parts = self.predict(self.attend(windows)[0].reshape(-1, WIDTH), classes.ravel())
        chosen = of_member.ravel()[np.arange(0, of_member.size, GROUPS) + members]
        for g, part in parts:
            chosen[part] *= of_group[part, g]
        out = np.empty(len(chosen))
        out[order] = np.log(chosen)
        return out.reshape(classes.shape)


def windows_of(subwords: np.ndarray, end: int, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of texts, and the subword after each position of their second halves; both are padded with ends.

    ``sizes`` tells how many subwords each text has; without it there is one text. Windows overlap
    by a half, so every subword is a successor once, with at least ``HALF`` before it where there are.
    """
    sizes = np.array([len(subwords)]) if sizes is None else sizes
    blocks = -(-(sizes + 1) // HALF)
    first = np.cumsum(blocks) - blocks
    # Each subword's place among the successors; before each text's successors stands one more half.
    place = np.arange(len(subwords)) + np.repeat(first * HALF - (np.cumsum(sizes) - sizes), sizes)
    after = np.full(blocks.sum() * HALF, end)
    after[place] = subwords
    before = np.full((blocks.sum() + len(sizes)) * HALF, end)
    before[place + np.repeat((np.arange(len(sizes)) + 1) * HALF + 1, sizes)] = subwords
    halves = before.reshape(-1, HALF)
    start = np.arange(blocks.sum()) + np.repeat(np.arange(len(sizes)), blocks)
    return np.hstack([halves[start], halves[start + 1]]), after.reshape(-1, HALF)


def count_subwords(counts: DataFrame, cutter_of: Callable[[], SubwordCutter], n: int) -> np.ndarray:
    """How often each subword occurs, from the words' counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, found = cutter_of(), np.zeros(n, np.int64)
        for batch in batches:
            words, times = batch["word"].to_pylist(), batch["count"].to_numpy()
            ids = cutter.cut(words)
            found += np.bincount(ids, times[np.cumsum(cutter.starts_word[ids]) - 1], n).astype(np.int64)
        known = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"subword": known, "n": found[known]})

    found = np.zeros(n, np.int64)
    found[-1] = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    rows = counts.where(F.col("word") != F.lit(END)).mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).collect()
    for row in rows:
        found[row["subword"]] = row["n"]
    return found


def training_batches(texts: Iterable[str | None], cutter: SubwordCutter, subwords: Subwords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of the texts and their successors' classes, ``AT_ONCE`` at a time, mixed with those of texts nearby."""
    for lot in lots_of(texts):
        ids, sizes = cutter.cut_texts(*distinct_words(lot))
        windows, after = windows_of(ids, cutter.end, sizes)
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for start in range(0, len(order), AT_ONCE):
            some = order[start : start + AT_ONCE]
            yield subwords.input[windows[some]], subwords.of_class[after[some]]


def averaged(weights: list[tuple[int, bytes]]) -> tuple[int, bytes]:
    """The mean of packed weights, each counted by its steps."""
    steps = sum(n for n, _ in weights)
    total = sum(np.frombuffer(packed, np.float32) * np.float64(n) for n, packed in weights)
    return steps, (total / max(steps, 1)).astype(np.float32).tobytes()


def train_round(model: AttentionModel, texts: DataFrame, cutter_of: Callable[[], SubwordCutter], subwords: Broadcast, rate: float) -> None:
    """Has each task learn from its own texts, starting with the model's weights, and takes the mean of what they reach."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel(np.full(CLASSES, 1 / CLASSES))
        own.weights = {name: table.copy() for name, table in shared.value.weights.items()}

        read = (text.as_py() for batch in batches for text in batch["text"])
        steps = own.train(training_batches(read, cutter_of(), subwords.value), rate)
        packed = np.concatenate([table.ravel() for table in own.weights.values()]).tobytes()
        yield pa.RecordBatch.from_pydict({"steps": pa.array([steps] if steps else [], pa.int64()), "weights": pa.array([packed] if steps else [], pa.binary())})

    def average(some: pa.Table) -> pa.Table:
        steps, packed = averaged(list(zip(some["steps"].to_pylist(), some["weights"].to_pylist())))
        return pa.table({"steps": [steps], "weights": pa.array([packed], pa.binary())})

    schema = "steps long, weights binary"
    # Some tasks' weights are averaged in one task, and the driver gets few rows.
    found = texts.select("text").mapInArrow(learn, schema).groupBy((F.spark_partition_id() % 4).alias("some")).applyInArrow(average, schema).collect()
    if found:
        _, packed = averaged([(row["steps"], bytes(row["weights"])) for row in found])
        flat, at = np.frombuffer(packed, np.float32), 0
        for name, table in model.weights.items():
            model.weights[name] = flat[at : at + table.size].reshape(table.shape).copy()
            at += table.size


def count_words(texts: DataFrame) -> DataFrame:
    """word and count over all texts, one end for each; tasks count some texts at a time before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in lots_of(text.as_py() for batch in batches for text in batch["text"]):
            distinct, numbers, _ = distinct_words(lot)
            times = np.append(np.bincount(numbers, minlength=len(distinct)), len(lot))
            yield pa.RecordBatch.from_pydict({"word": pa.array([*distinct, END], pa.binary()), "count": pa.array(times, pa.int64())})

    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> dict[bytes, int]:
    """Counts of all words from some count upwards, ``FREQUENT_WORDS`` at most."""
    sizes = counts.groupBy(F.floor(F.log2(F.col("count").cast("double")) * 4).alias("size")).agg(F.count("*").alias("n"), F.min("count").alias("least"))
    most, total = None, 0
    for row in sorted(sizes.collect(), key=lambda row: -row["size"]):
        total += row["n"]
        if total > FREQUENT_WORDS:
            break
        most = row["least"]
    return {bytes(r["word"]): r["count"] for r in counts.where(F.col("count") >= most).select("word", "count").collect()} if most else {}


def score_texts(docs: DataFrame, held_out: Column, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under word counts and under the attention model.

    Learns from the texts whose ``held_out`` is false. Words are separated by ASCII white
    space, A-Z in lower case, and each text has one end as its last token. A null
    text counts as empty and has its end only. Returns, per document: ``id_col``,
    held_out, n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (by smoothed word counts) and score (the model's, over the subwords that
    ``ranks_file``, a ``tiktoken`` vocabulary, cuts the words into). Ids are unique.
    Without any training text all words are unknown, and the model is untrained.
    """
    context = docs.sparkSession.sparkContext
    cutter_of = cutter_for(docs, ranks_file)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counts = checkpointed(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    whole = total + SMOOTHING * (distinct + 1)
    known = {word: math.log10((n + SMOOTHING) / whole) for word, n in frequent_words(counts).items()}

    subwords = Subwords(count_subwords(counts, cutter_of, cutter_of().end + 1))
    numbered = context.broadcast(subwords)
    model = AttentionModel(subwords.class_share)
    part = F.pmod(F.xxhash64("id"), F.lit(len(RATES)))
    for number, rate in enumerate(RATES):
        train_round(model, training.where(part == number), cutter_of, numbered, rate)
    shared = context.broadcast((model, known))
    kinds = {"id": texts.schema["id"].dataType.simpleString(), "held_out": "boolean", "word": "binary", "n": "long", "known": "long", "base": "double", "score": "double"}

    def model_scores(ids: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
        """Each text's logarithm of probability; the windows of all texts are scored together."""
        model, known = shared.value[0], numbered.value
        windows, after = windows_of(ids, end, sizes)
        found = np.empty(after.shape)
        for i in range(0, len(windows), AT_ONCE):
            some = slice(i, i + AT_ONCE)
            found[some] = model.log_probabilities(known.input[windows[some]], known.of_class[after[some]]) + known.share[after[some]]
        padded = -(-(sizes + 1) // HALF) * HALF
        starts = np.cumsum(padded) - padded
        # What follows a text's end is padding.
        bounds = np.stack([starts, starts + sizes + 1], axis=1).ravel()
        return np.add.reduceat(np.append(found, 0.0), bounds)[::2] / math.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, table = cutter_of(), shared.value[1]
        for batch in batches:
            first = 0
            for lot in lots_of(text.as_py() for text in batch["text"]):
                some = batch.slice(first, len(lot))
                first += len(lot)
                distinct, numbers, sizes = distinct_words(lot)
                scores = model_scores(*cutter.cut_texts(distinct, numbers, sizes), cutter.end)
                # A word without a frequent one's value counts as NaN here, and goes to the join.
                values = np.array(list(map(table.get, distinct)), np.float64)[numbers]
                text, rare = np.repeat(np.arange(len(lot)), sizes), np.isnan(values)
                joined, times = np.unique(text[rare] * len(distinct) + numbers[rare], return_counts=True)
                at, word = np.divmod(joined, max(len(distinct), 1))
                n_known, base = np.bincount(text[~rare], minlength=len(lot)), np.bincount(text[~rare], values[~rare], len(lot))
                # What is known here goes with a key that no word equals. It comes from the row's id, so that a task run again sends it the same way.
                words = [*map(distinct.__getitem__, word.tolist()), *(f" {key}".encode() for key in some["id"])]
                # The end of a text is known if any text was learned from.
                if END in table:
                    n_known, base = n_known + 1, base + table[END]
                else:
                    at, times, words = np.append(np.arange(len(lot)), at), np.append(np.ones(len(lot), np.int64), times), [END] * len(lot) + words
                none, taken = np.zeros(len(at)), pa.array(np.append(at, np.arange(len(lot))))
                columns = {
                    "id": some["id"].take(taken),
                    "held_out": some["held_out"].take(taken),
                    "word": pa.array(words, pa.binary()),
                    "n": pa.array(np.append(times, np.zeros(len(lot), np.int64))),
                    "known": pa.array(np.append(none.astype(np.int64), n_known)),
                    "base": pa.array(np.append(none, base)),
                    "score": pa.array(np.append(none, scores)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    scored = texts.select("id", "held_out", "text").mapInArrow(score, ", ".join(f"{k} {v}" for k, v in kinds.items()))
    joined = scored.join(counts, "word", "left")
    seen = F.coalesce("count", F.lit(0))
    return (
        joined.groupBy("id", "held_out")
        .agg(
            F.sum(F.col("n") + F.col("known")).alias("n_tokens"),
            F.sum(F.col("known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("n") * F.log10((seen + SMOOTHING) / whole)).alias("base_score"),
            F.sum("score").alias("score"),
        )
        .select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )
