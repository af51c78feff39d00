"""Words of a corpus that are spelt almost alike, each with its usual spelling.

Two words differ by one character if they agree before it and after it. The nodes of a
trie over the words stand for what comes before a place, those of a trie over the
reversed words for what comes after. Each node is numbered by a hash of its characters,
so that any task can number it alone. A dictionary of node pairs has each word under

* the pairs around each of its characters, which is skipped, and
* the pairs around each gap between them, where nothing is skipped.

Words that skip a character under the same pair differ by a replaced one, and a word with a
gap there lacks the character that the others skip. A pair holds one word with a
gap, and words that skip as there are letters, so no group is large, however many words there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import checkpointed

#: In Latin-1, A-Z become a-z, letters stay, and all else becomes a space.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
HELD_WORDS = 300_000
SLICE = 1 << 20


def runs_of(text: str) -> Iterator[list[bytes]]:
    """Runs of ASCII letters and characters U+00C0 to U+00FF, A-Z in lower case, in Latin-1."""
    carried = b""
    for start in range(0, len(text), SLICE):
        part = carried + text[start : start + SLICE].encode("latin-1", "replace").translate(LETTERS)
        if start + SLICE < len(text):
            part, _, carried = part.rpartition(b" ")
        yield part.split(b" ")


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n, its occurrences in all texts; tasks add up what they read before the shuffle."""

    def rows(counts: Counter) -> pa.RecordBatch:
        counts.pop(b"", None)
        return pa.RecordBatch.from_pydict({"word": pa.array([word.decode("latin-1") for word in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for runs in runs_of(text.as_py() or ""):
                    counts.update(runs)
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(word: Column) -> Column:
    """The word's entries in the dictionary: before and after, the two nodes' numbers, and kind.

    kind is 0 for a gap, 1 for a skipped character, and 2 for a skipped one that equals the one
    before it. Skipping any of several equal neighbours leaves the same word, so only kind 1 is matched with a gap.
    """
    n = F.length(word)
    before = lambda i: F.xxhash64(F.substring(word, F.lit(1), i))
    after = lambda i: F.xxhash64(F.reverse(F.substring(word, i + 1, n)))
    letter = lambda i: F.substring(word, i, F.lit(1))
    gaps = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(before(i).alias("before"), after(i).alias("after"), F.lit(0).alias("kind")))
    skips = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(before(i - 1).alias("before"), after(i).alias("after"), F.when((i > 1) & (letter(i) == letter(i - 1)), 2).otherwise(1).alias("kind")),
    )
    return F.concat(gaps, skips)


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has words one character away: word, n_near and usual, the most frequent of those (n, word).

    ``words`` has distinct words and n. Of equally frequent words the first in code-point order is taken.
    """
    entry = F.struct((-F.col("n")).alias("less"), "word", "kind")
    groups = (
        words.select("word", "n", F.explode(node_pairs(F.col("word"))).alias("at"))
        .select("word", "n", "at.*")
        .groupBy("before", "after")
        .agg(F.array_sort(F.collect_list(entry)).alias("members"))
        .where(F.size("members") > 1)
    )
    # Members are sorted by frequency, so each one's best neighbour is the first that it may be matched with.
    meets = lambda a, b: (a["word"] != b["word"]) & F.when(a["kind"] == 0, b["kind"] == 1).when(b["kind"] == 0, a["kind"] == 1).otherwise(True)
    matched = groups.select(
        F.explode(
            F.transform("members", lambda a: F.struct(a["word"].alias("word"), F.filter("members", lambda b: meets(a, b)).alias("near")))
        ).alias("m")
    ).where(F.size("m.near") > 0)
    best = F.min(F.struct(F.col("m.near")[0]["less"].alias("less"), F.col("m.near")[0]["word"].alias("word")))
    found = matched.groupBy(F.col("m.word").alias("word")).agg(F.sum(F.size("m.near")).alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("usual"))


def last_forms(forms: DataFrame) -> DataFrame:
    """For each word with a form: word and root, the last form that following them from the word gives.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so the chains are
    short and end.
    """
    ahead = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2, text_col: str = "text") -> DataFrame:
    """The words of all texts with their usual spelling.

    A word is a longest run of ASCII letters and characters U+00C0 to U+00FF, A-Z in lower case, of at
    least ``least_length`` characters and ``least_count`` occurrences. Words are near if one
    inserted, deleted or replaced character turns one into the other. Returns, for each
    word: word, n (its occurrences), n_near, form (the most frequent near word, if it is at
    least ``times`` times, 2 or more, as frequent; otherwise null), form_n and root (the word itself
    without a form, or else its form's root). Null and empty texts have no words.
    """
    words = count_runs(docs, text_col).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length))
    words = checkpointed(words)
    usual = F.col("usual.n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("usual.word")).alias("form"),
        F.when(usual, F.col("usual.n")).alias("form_n"),
    )
    found = checkpointed(found)
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
