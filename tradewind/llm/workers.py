"""Helpers for functions that Python workers apply to whole texts."""

from __future__ import annotations

import gc
import re
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<long>": pa.list_(pa.int64()),
    "array<array<long>>": pa.list_(pa.list_(pa.int64())),
}


def per_text(make: Callable[[], Callable], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that maps each text to a struct of ``fields``.

    ``make`` runs once in a task and returns a function from one text (as
    ``str``, a null as the empty text) to a tuple of the fields' values. Texts
    are taken one at a time, so a task holds one Arrow batch and one text. What
    the function remembers is freed at the task's end.
    """
    types_ = [ARROW_TYPES[kind] for kind in fields.values()]
    names = list(fields)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for texts in batches:
            rows = [one(text.as_py() or "") for text in texts]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types_)], names=names)
        del one
        gc.collect()  # functions and their memos refer to each other

    return F.arrow_udf(apply, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def kept_in_worker(key: tuple, build: Callable[[], object]) -> object:
    """``build()``'s value, made once in a Python worker's life and shared by its tasks."""
    store = sys.modules.setdefault("_tradewind_kept", types.ModuleType("_tradewind_kept")).__dict__
    if key not in store:
        store[key] = build()
    return store[key]


class Memo(dict):
    """Results of ``function`` by argument, for the arguments used last.

    When arguments and results take half of ``most_bytes`` it starts anew and keeps
    the full generation aside, from which arguments that come again are taken over.
    """

    ENTRY = 100  # bytes that a dictionary needs for an entry, about

    def __init__(self, function: Callable, most_bytes: int = 96 << 20):
        super().__init__()
        self.function, self.half, self.size, self.earlier = function, most_bytes // 2, 0, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.function(key)
        if self.size >= self.half:
            self.earlier = dict(self)
            self.clear()
            self.size = 0
        self.size += sys.getsizeof(key) + sys.getsizeof(value) + self.ENTRY
        self[key] = value
        return value


WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each but the first starting at a single space."""
    start = 0
    while len(text) - start > size and (gap := WORD_GAP.search(text, start + size)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:] if start else text
