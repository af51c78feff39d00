"""Groups of texts whose sets of word n-grams are similar.

1. Texts with equal sets form one class, and only its first text goes on.
2. Min-hash keys gather the texts that may be similar. Their number is such that
   a pair just at the threshold shares no key once in a million. Texts that share a
   key are connected if enough of all their minima agree too, so that a template
   that many texts have in part doesn't connect them.
3. Connected texts are compared in tiles: each holds two neighbouring bands of set
   sizes, as sets further apart can't be similar, and is of bounded size. A bitmap
   of hashed n-grams bounds the overlap from above: each bit that differs is an
   n-gram that only one of the two has. Pairs that pass are decided by
   intersecting the sorted sets.
4. A tile returns one link for each text, to the first of those that it is
   connected to, not all pairs. The components of these links are the groups.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.graphs import connected_components, in_tiles, per_tile, with_component
from tradewind.llm.workers import per_text, slices
from tradewind.operators.joins import join_splittable
from tradewind.session import checkpointed

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
KEY_ROWS = 6
MISSED = 1e-6
TILE_NGRAMS = 2_000_000
TILE_TEXTS = 2_000
KEY_TILE = ["key", "tile_a", "tile_b"]
SET_TILE = ["component", "band", "tile_a", "tile_b"]
#: Standard deviations by which the minima of a pair at the threshold may agree less than expected.
SLACK = 5.5


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each hash's differences over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ngram_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams; those of a shorter text are its whole word sequence."""
    parts = (part.encode().translate(LOWER).split() for part in slices(text))
    words = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part)) for part in parts])
    size = min(width, len(words))
    if not size:
        return words
    h = words[: len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        h = h * BASE + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(h))


class KeyMaker:
    """Min-hash keys: equal keys of two sets are likelier the more they overlap."""

    def __init__(self, percent: int):
        agree = (percent / 100) ** KEY_ROWS
        self.n_keys = math.ceil(math.log(MISSED) / math.log(1 - agree))
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 1 << 32, self.n_keys * KEY_ROWS, np.uint32) | np.uint32(1)
        self.weights = random.integers(0, 1 << 63, (self.n_keys, KEY_ROWS), np.uint64) | np.uint64(1)
        self.offsets = random.integers(0, 1 << 63, self.n_keys, np.uint64)
        # Bytes of different minima agree once in 256 times.
        n, p = self.n_keys * KEY_ROWS, percent / 100 + (1 - percent / 100) / 256
        self.least_agreeing = math.floor(n * p - SLACK * math.sqrt(n * p * (1 - p)))

    def keys(self, ngrams: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The keys, and one byte of each minimum that they were made from."""
        low = ngrams.astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), 512):
            np.minimum(least, (low[i : i + 512, None] * self.factors).min(axis=0), out=least)
        rows = least.reshape(self.n_keys, KEY_ROWS).astype(np.uint64)
        keys = mixed((rows * self.weights).sum(axis=1, dtype=np.uint64) + self.offsets).view(np.int64)
        return keys, (mixed(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes()


def alike(tile: pa.Table, least: int) -> pa.Table:
    """For each text that shares ``least`` minima with another of its key, its id and the first id that it is so connected to."""
    ids = tile["id"].to_numpy()
    minima = np.stack([np.frombuffer(m.as_py(), np.uint8) for m in tile["minima"]])
    left, first_of = np.arange(len(ids)), ids.copy()
    while len(left):
        reached, group = [left[0]], [left[0]]
        left = left[1:]
        while reached and len(left):
            near = (minima[left] == minima[reached.pop()]).sum(axis=1) >= least
            reached.extend(left[near])
            group.extend(left[near])
            left = left[~near]
        first_of[group] = ids[group].min()
    moved = first_of != ids
    return pa.table({"id": ids[moved], "first": first_of[moved]})


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap of hashed members for each set, about four bits wide for each member of a middling one."""
    width = 1 << min(13, max(8, int(4 * np.median([len(s) for s in sets])).bit_length()))
    bits = np.zeros((len(sets), width), bool)
    for row, members in zip(bits, sets):
        row[members & np.uint64(width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def first_connected(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each text that verified links connect to others, its id and the smallest id among them.

    From each text reached, the texts not yet reached are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    ids, sets = ids[order], [sets[i] for i in order]
    sizes, maps = np.array([len(s) for s in sets]), bitmaps(sets)
    left = np.ones(len(sets), bool)
    links = []
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start], reached, group = False, [start], [start]
        while reached:
            i = reached.pop()
            n = sizes[i]
            low, high = np.searchsorted(sizes, -(-percent * n // 100)), np.searchsorted(sizes, 100 * n // percent, "right")
            others = low + np.flatnonzero(left[low:high])
            both = sizes[others] + n
            differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
            others = others[(100 + percent) * (both - differ) >= 2 * percent * both]
            if not len(others):
                continue
            members = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], members), n - 1)
            starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            common = np.add.reduceat((sets[i][at] == members).astype(np.int64), starts)
            found = others[(100 + percent) * common >= percent * (sizes[others] + n)]
            left[found] = False
            reached.extend(found.tolist())
            group.extend(found.tolist())
        first = int(ids[group].min())
        links.extend((int(i), first) for i in ids[group] if i != first)
    return links


def ngram_groups(docs: DataFrame, width: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each text; two texts link if their n-gram sets' Jaccard similarity is ``percent`` / 100 or more.

    Words are separated by ASCII white space, A-Z in lower case. A text of fewer
    than ``width`` words has its whole sequence as its one n-gram. A null text or
    one without words has an empty set and links with nothing. Returns one row per
    input row: ``id_col``, n_shingles (the set's size) and component_id, the smallest
    id that links reach, its own included. Ids are whole numbers and unique.
    """

    def make():
        maker = KeyMaker(percent)

        def signature(text: str):
            ngrams = ngram_set(text, width)
            if not len(ngrams):
                return 0, None, None, None
            return len(ngrams), hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest(), *maker.keys(ngrams)

        return signature

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = per_text(make, {"n": "long", "set": "binary", "keys": "array<long>", "minima": "binary"})(F.col("text"))
    signed = checkpointed(texts.select("id", signed.alias("s")).select("id", "s.*"))

    # Equal sets have equal keys, so grouping by all gives one row per set.
    classes = signed.where("n > 0").groupBy("set", "keys", "minima").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = checkpointed(classes)
    keyed = classes.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    met = checkpointed(join_splittable(keyed, shared, ["key"]).withColumn("weight", F.lit(1)))
    pairs = in_tiles(met, ["key"], "id", "weight", TILE_TEXTS).join(classes.select("id", "minima"), "id").select(*KEY_TILE, "id", "minima")
    enough = KeyMaker(percent).least_agreeing
    links = per_tile(pairs, KEY_TILE, lambda tile: alike(tile, enough), "id long, first long", met.count() // (2 * TILE_TEXTS) + 1)
    near = connected_components(links.distinct())
    near = checkpointed(near.union(near.select("component", "component").distinct()))

    def make_sets():
        return lambda text: (ngram_set(text, width).tobytes(),)

    sets = with_component(texts, near).select("id", "component", per_text(make_sets, {"set": "binary"})(F.col("text"))["set"].alias("set"))
    # A text counts by its n-grams, but at least so much that a tile has no more than TILE_TEXTS of them.
    weight = F.greatest(F.octet_length("set") / 8, F.lit(TILE_NGRAMS // TILE_TEXTS)).cast("long")
    # Sizes of similar sets differ by less than a band's width, so each text is compared with its own band and the next.
    width = math.log(100 / percent) * (1 + 1e-9)
    band = F.floor(F.log(F.octet_length("set").cast("double")) / width)
    banded = checkpointed(sets.withColumn("weight", weight)).withColumn("band", F.explode(F.array(band - 1, band)))
    tiles = in_tiles(banded, ["component", "band"], "id", "weight", TILE_NGRAMS)

    def link(tile: pa.Table) -> pa.Table:
        members = [np.frombuffer(s.as_py(), np.uint64) for s in tile["set"]]
        links = first_connected(tile["id"].to_numpy(), members, percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = per_tile(tiles.select(*SET_TILE, "id", "set"), SET_TILE, link, "a long, b long", near.count() // 500 + 1)
    groups = connected_components(links)
    # Only classes of several texts, or with links, have another component than the text itself.
    moved = classes.join(groups, "id", "left").where("copies > 1 or component is not null").select("set", F.coalesce("component", "id").alias("component"))
    return signed.join(moved, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
