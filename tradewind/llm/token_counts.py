"""Number of subword tokens of each text, by byte-pair merging without identifiers.

A word starts as one symbol for each byte. A heap holds the adjacent pairs
that the vocabulary can merge, lowest rank first, and a linked list holds the
symbols that are left. Every merge takes one symbol away, so the number of
tokens is the number of bytes less the number of merges.
"""

from __future__ import annotations

import copy
import json
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.workers import Memo, kept_in_worker, per_text, slices


def merge_symbols(symbols: list, ranks) -> int:
    """Merge adjacent ``symbols`` in place, lowest rank and then leftmost first.

    ``ranks.get((left, right), -1)`` gives a pair's rank. A symbol merged into
    its left neighbour becomes None. Returns the number of merges.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])] + [-1]
    heap = [r * n + i for i, r in enumerate(rank) if r >= 0]
    heapify(heap)
    merges = 0
    while heap:
        r, i = divmod(heappop(heap), n)
        if rank[i] != r:  # one of the two has been merged since
            continue
        j = after[i]
        k = after[i] = after[j]
        symbols[i] += symbols[j]
        symbols[j], rank[j], rank[i] = None, -1, -1
        merges += 1
        if k < n:
            before[k] = i
            rank[i] = r = ranks.get((symbols[i], symbols[k]), -1)
            if r >= 0:
                heappush(heap, r * n + i)
        h = before[i]
        if h >= 0:
            rank[h] = r = ranks.get((symbols[h], symbols[i]), -1)
            if r >= 0:
                heappush(heap, r * n + h)
    return merges


#: Letters and digits up to U+00FF, which a normalizer only lower-cases; other signs there join into runs, but for the apostrophe.
PLAIN_WORDS = re.compile("[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")
#: Splits words as PLAIN_WORDS does; normalizes by composing, joining white space and lower-casing.
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_RUN = re.compile("[!-&(-~¡-ÿ]*")


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts for a ``tokenizers`` file with a byte-pair model.

    The file's own normalizer and word splitter cut a text into words. Its
    patterns never join characters across a space, so a text is looked up
    space by space, and only character runs not met before are worked out.
    """

    def __init__(self, file_text: str):
        from tokenizers import Tokenizer

        model = json.loads(file_text)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.suffix = model["model"].get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in model["added_tokens"]]
        self.letters = dict(enumerate(byte_letters()))
        self.plain = PLAIN_SPLIT in file_text.replace("\\\\", "\\") and '"Lowercase"' in file_text
        self.tokenizer = Tokenizer.from_str(file_text)
        self.start_memos()

    def start_memos(self) -> None:
        self.of_word = Memo(self.count_word)
        self.of_run = Memo(self.count_run)

    def for_task(self) -> TokenCounter:
        """A counter that shares the vocabulary and remembers nothing yet."""
        own = copy.copy(self)
        own.start_memos()
        return own

    def count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.suffix
        return len(word) - merge_symbols(symbols, self.ranks)

    def count_run(self, run: str) -> int:
        for token in self.special:
            if token in run:
                return sum(map(self.count_run, run.split(token))) + run.count(token)
        if not run:
            return 0
        if self.plain and PLAIN_RUN.fullmatch(run):
            words = PLAIN_WORDS.findall(run.lower())
            return sum(self.of_word[w if w.isascii() else w.encode().decode("latin-1").translate(self.letters)] for w in words)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(run))
        return sum(self.of_word[word] for word, _ in words)

    def count(self, text: str) -> int:
        return sum(sum(map(self.of_run.__getitem__, part.replace("\n", " ").split(" "))) for part in slices(text))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every text, one row per input row.

    Returns ``id_col``, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). A null text counts as empty, with no tokens. Special
    strings inside texts count as one token each. Repeated rows are counted
    each; columns other than the two named are not read.

    ``tokenizer_file`` is read on the driver and broadcast: its size is that of
    a vocabulary, whatever the number of texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = kept_in_worker(("token counter", tokenizer_file), lambda: TokenCounter(shared.value)).for_task()
        return lambda text: (counter.count(text),)

    tokens = per_text(make, {"n": "long"})(F.col(text_col))["n"]
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
