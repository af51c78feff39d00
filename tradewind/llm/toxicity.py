"""Toxicity of texts by a support vector machine over a subsequence string kernel.

The kernel compares words by the four-letter subsequences they share, weighted
down for each letter skipped, up to three, so an insult with inserted characters or another
ending stays close to the ones learned. Nyström landmarks, some learned words,
span the machine's feature space. As the kernel is a sum over subsequences, the
machine turns into one weight for each subsequence, which is quick to apply.

Which words to learn from follows from labelled sentences: words whose sentences
are from toxic texts far more often than chance allows, and others.
"""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.workers import per_text, slices

DECAY = 0.7
#: Letters that may be skipped within a subsequence.
SKIPPED = 3
LANDMARKS = 200
LABELLED_TEXTS = 12_000
LEARNED_WORDS = 3_000
#: Words that aren't toxic looked through at once; of the first, those that a machine finds hardest are learned in the next round.
OTHER_WORDS = 60_000
HARD_WORDS = 1_500
ROUNDS = 3
HELD_RUNS = 400_000
#: Four or more single characters between spaces, as in a word that is spaced out.
SPACED_OUT = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
SIGNS = re.compile(r"[\W_]+")


#: For windows of each length, where the last three of four letters may stand after the first, and the weight of that.
PLACES = [[(DECAY ** (last - 3), second, third, last) for last in range(3, n) for second, third in combinations(range(1, last), 2)] for n in range(5 + SKIPPED)]


def length(n: int | np.ndarray) -> float | np.ndarray:
    """What a word's subsequences are divided by, from the number of its letters and borders."""
    return np.sqrt(sum(math.comb(skipped + 2, 2) * DECAY ** (2 * skipped) * np.maximum(0, n - 3 - skipped) for skipped in range(SKIPPED + 1)))


def subsequences(word: str) -> dict[str, float]:
    """Weights of the word's four-letter subsequences; borders count as letters, and up to ``SKIPPED`` letters are skipped."""
    w = f"^{word}$"
    n = len(w)
    whole = float(length(n))
    found: dict[str, float] = {}
    for i in range(n - 3):
        window = w[i : i + 4 + SKIPPED]
        for weight, second, third, last in PLACES[len(window)]:
            key = window[0] + window[second] + window[third] + window[last]
            found[key] = found.get(key, 0.0) + weight / whole
    return found


def train_machine(toxic: list[str], other: list[str]) -> dict[str, float]:
    """Weights of subsequences, with the constant at the empty one; a word's value is above 0 if it is toxic.

    The squared hinge loss is minimised by Newton steps on the Nyström features;
    both classes weigh the same.
    """
    marks = toxic[: LANDMARKS // 2] + other[: LANDMARKS - min(len(toxic), LANDMARKS // 2)]
    found = [subsequences(word) for word in marks]
    index = {key: at for at, key in enumerate(dict.fromkeys(key for keys in found for key in keys))}
    table = np.zeros((len(index), len(marks)))
    for at, keys in enumerate(found):
        table[[index[key] for key in keys], at] = list(keys.values())

    def kernel(words: list[str]) -> np.ndarray:
        rows = np.zeros((len(words), len(marks)))
        for row, word in zip(rows, words):
            known = [(index[key], value) for key, value in subsequences(word).items() if key in index]
            if known:
                at, value = zip(*known)
                row[:] = np.array(value) @ table[list(at)]
        return rows

    values, vectors = np.linalg.eigh(kernel(marks))
    use = values > 1e-6 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    x = np.hstack([kernel(toxic + other) @ to_features, np.ones((len(toxic) + len(other), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(other)])
    cost = np.repeat([1 / len(toxic), 1 / len(other)], [len(toxic), len(other)])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, 1e-3), 1e-6))
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(50):
        near = x[active] * cost[active, None]
        w = np.linalg.solve(near.T @ x[active] + ridge, near.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    per_mark = to_features @ w[:-1]
    return dict(zip(index, (table @ per_mark).tolist())) | {"": float(w[-1])}


class Machine:
    """Values of many words at once: the constant and the weights of a word's subsequences.

    A subsequence is looked up by the numbers of its first and its last two letters.
    """

    def __init__(self, weights: dict[str, float]):
        self.constant = weights[""]
        keys = [key for key in weights if key]
        letters = sorted(set("".join(keys)))
        self.letters = np.zeros(0x110000, np.uint16)
        self.letters[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        starts, ends = ({pair: at + 1 for at, pair in enumerate(sorted({key[part] for key in keys}))} for part in (slice(2), slice(2, 4)))
        self.starts, self.ends = (self.numbered(pairs, len(letters)) for pairs in (starts, ends))
        self.weights = np.zeros((len(starts) + 1, len(ends) + 1), np.float32)
        for key in keys:
            self.weights[starts[key[:2]], ends[key[2:]]] = weights[key]

    def numbered(self, pairs: dict[str, int], n_letters: int) -> np.ndarray:
        table = np.zeros((n_letters + 1, n_letters + 1), np.int32)
        for pair, number in pairs.items():
            table[self.letters[ord(pair[0])], self.letters[ord(pair[1])]] = number
        return table

    def values(self, words: list[str]) -> np.ndarray:
        """Values of words of two letters or more."""
        sizes = np.array([len(word) + 2 for word in words])
        word_of = np.repeat(np.arange(len(words)), sizes)
        w = self.letters[np.frombuffer("".join([f"^{word}$" for word in words]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        apart = range(1, SKIPPED + 2)
        starts = {d: self.starts[w[:-d], w[d:]] for d in apart}
        ends = {d: self.ends[w[:-d], w[d:]] for d in apart}
        sums = np.zeros(len(words))
        for last in range(3, min(4 + SKIPPED, len(w))):
            n = len(w) - last
            found = sum(self.weights[starts[second][:n], ends[last - third][third : third + n]] for second, third in combinations(range(1, last), 2))
            inside = word_of[:n] == word_of[last:]
            sums += DECAY ** (last - 3) * np.bincount(word_of[:n], found * inside, len(words))
        return self.constant + sums / length(sizes)


def train_on_hard_words(toxic: list[str], other: list[str]) -> tuple[dict[str, float], set[str]]:
    """Train on toxic words and some others, and again with those others that came out highest.

    Returns the weights, and the others that still come out as toxic: harmless words too like an insult.
    """
    some, learned = other[:OTHER_WORDS], other[: 2 * LEARNED_WORDS]
    weights = train_machine(toxic, learned)
    for _ in range(ROUNDS):
        hardest = sorted(zip(Machine(weights).values(some).tolist(), some), reverse=True)[:HARD_WORDS]
        learned = list(dict.fromkeys(learned + [word for value, word in hardest if value > -0.9]))
        weights = train_machine(toxic, learned)
    machine, harmless = Machine(weights), set()
    for start in range(0, len(other), OTHER_WORDS):
        part = other[start : start + OTHER_WORDS]
        harmless.update(word for word, value in zip(part, machine.values(part).tolist()) if value > -0.5)
    return weights, harmless


class WordJudge:
    def __init__(self, weights: dict[str, float], harmless: set[str]):
        self.machine, self.harmless = Machine(weights), harmless
        self.seen: dict[str, float] = {}

    def judge_runs(self, runs: set[str]) -> float:
        """The highest value of any run without spaces: of each word that signs part in it, and of all its letters together."""
        new = [run for run in runs if run not in self.seen]
        words, owners = [], []
        for run in new:
            word = run.lower()
            for one in [word] if word.isalnum() else {*(parts := SIGNS.split(word)), "".join(parts)}:
                if len(one) >= 3 and one not in self.harmless:
                    words.append(one)
                    owners.append(run)
        found = dict.fromkeys(new, -9.0)
        if words:
            for run, value in zip(owners, self.machine.values(words).tolist()):
                if value > found[run]:
                    found[run] = value
        best = max([self.seen[run] for run in runs if run not in found] + list(found.values()), default=-9.0)
        if len(self.seen) > HELD_RUNS:
            self.seen = {}
        self.seen.update(found)
        return best

    def judge(self, text: str) -> float:
        """The highest value of any word of a text, spaced-out words included; -9 without words."""
        return max(self.judge_runs({*part.split(), *(spaced.replace(" ", "") for spaced in SPACED_OUT.findall(part))}) for part in slices(text))


def labelled_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words of toxic and of other sentences, from texts with a toxic column of 0 or 1.

    Sentences that several texts share count once. A word is taken as toxic if all
    but a tenth of its sentences are, and so many that less than one word would get
    there by chance. The others begin with rare and frequent ones.
    """
    sentences = texts.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence")).groupBy("sentence").agg(F.min("toxic").alias("toxic"))
    words = sentences.select("toxic", F.explode(F.array_distinct(F.split("sentence", r"[^\p{L}\p{N}]+"))).alias("word")).where(F.length("word") >= 3)
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).persist()
    try:
        spread = counts.groupBy(F.least("n", F.lit(60)).alias("n")).agg(F.count("*").alias("words"), F.sum("bad").alias("bad"), F.sum("n").alias("all")).collect()
        share = sum(r["bad"] for r in spread) / max(1, sum(r["all"] for r in spread))
        enough = next((k for k in range(2, 60) if share**k * sum(r["words"] for r in spread if r["n"] >= k) < 0.5), 60)
        bad = counts.where((F.col("bad") >= enough) & (F.col("bad") >= 0.9 * F.col("n"))).orderBy(F.desc("bad"), "word").limit(LEARNED_WORDS)
        good = counts.where(F.col("bad") <= 0.5 * F.col("n"))
        often, seldom = good.orderBy(F.desc("n"), "word").limit(LEARNED_WORDS), good.orderBy(F.xxhash64("word"))
        toxic, often, seldom = (words.select("word").toArrow()["word"].to_pylist() for words in (bad, often, seldom))
        return toxic, list(dict.fromkeys(seldom[:LEARNED_WORDS] + often + seldom))
    finally:
        counts.unpersist()


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a logistic curve, by Newton steps with a little damping."""
    x1, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        w = w + np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + 0.05 * np.eye(2), x1.T @ (y - p) - 0.05 * w)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> Column:
    """A column expression for ``docs``: a struct of score, from 0 to 1, and predicted, 1 from ``threshold`` on.

    ``labels`` has ``id_col`` and toxic (0 or 1) of the texts to learn from;
    ``LABELLED_TEXTS`` of them, chosen by a hash of the id, are used. A null or empty
    text scores like one without toxic words. Without labels of both classes, or
    toxic words that stand out, every score is 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("_id"), "toxic")
    # The limit bounds what is broadcast.
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_TEXTS)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "_id").select("_id", "text", "toxic")
    toxic, other = labelled_words(texts)
    learned = train_on_hard_words(toxic, other) if toxic and other else ({"": -9.0}, set())
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def make_judge():
        judge = WordJudge(*shared.value).judge
        return lambda text: (judge(text),)

    highest = per_text(make_judge, {"value": "double"})
    slope, constant = 0.0, -99.0
    if toxic and other:
        # A quarter of the texts is enough for two numbers.
        some = texts.where(F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0)
        seen = np.array([tuple(r) for r in some.select(highest(F.col("text"))["value"], "toxic").collect()], float)
        slope, constant = fit_logistic(np.clip(seen[:, 0], -3, 3), seen[:, 1])

    def make_score():
        judge = WordJudge(*shared.value).judge

        def score(text: str):
            p = 1 / (1 + math.exp(-(slope * min(3.0, max(-3.0, judge(text))) + constant)))
            return p, int(p >= threshold)

        return score

    return per_text(make_score, {"score": "double", "predicted": "int"})(F.col(text_col))
