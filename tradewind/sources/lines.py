"""Reading delivered files as lines with their byte positions.

Spark's text source yields lines without their positions. The position of a
line is the number of bytes before it in its file, so it is computed from
the lines themselves. Files are read with a newline as the only separator,
so that a carriage return stays in the line and is counted before it is
removed. Each task counts the bytes of the file splits it reads (rows of one
split arrive in order), and a small table of per-split totals gives every
split its starting byte. The lines are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPLIT_KEYS = ["file_path", "block_start"]


# One row per file split is broadcast up to so many; beyond, Spark picks the join.
_MOST_SPLITS = 1_000_000


def _split_positions() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The per-task step: bytes before each line within its file split.

    A carriage return at the end of a line belongs to its end; others end
    lines of their own, which are cut from the line's bytes. Built as a closure
    so that it is shipped to the executors by value and needs nothing from this
    package there.
    """
    keys = list(_SPLIT_KEYS)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried: dict[tuple[str, int], int] = {}
        for batch in batches:
            if batch.empty:
                continue
            before = pd.Series(0, index=batch.index, dtype="int64")
            for key, rows in batch.groupby(keys, sort=False).groups.items():
                sizes = batch.loc[rows, "n_bytes"].astype("int64")
                before.loc[rows] = carried.get(key, 0) + sizes.cumsum() - sizes
                carried[key] = carried.get(key, 0) + int(sizes.sum())
            batch = batch.assign(bytes_before=before, value=batch["value"].str.removesuffix("\r"))
            several = batch["line_bytes"].notna()
            if several.any():
                parts = batch.loc[several, "line_bytes"].map(lambda line: bytes(line).removesuffix(b"\r").split(b"\r"))
                cut = batch[several].assign(line_bytes=parts).explode("line_bytes")
                sizes = cut["line_bytes"].map(len) + 1
                cut["bytes_before"] += sizes.groupby(level=0).cumsum() - sizes
                cut["value"] = cut["line_bytes"].map(lambda line: line.decode("utf-8", "replace"))
                batch = pd.concat([batch[~several], cut]).sort_index(kind="stable")
            yield batch.drop(columns="line_bytes")

    return locate


def scan_lines(spark: SparkSession, path: str | list[str], glob_filter: str | None = None) -> DataFrame:
    """Read a folder, a file or a glob of text files (or a list of them) as lines.

    Returns file_name (without folder), file_path, byte_offset (position of
    the line's first byte in its file) and value (the line without its
    terminator). Lines end with LF, CRLF or CR, also mixed in one file, and the
    last one may lack its end. A UTF-8 byte-order mark is skipped and counted.
    Empty lines are kept. In files that aren't UTF-8, bytes that can't be read
    become U+FFFD, and the positions stay those of the file's own bytes.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    paths = [path] if isinstance(path, str) else list(path)
    # The position of the first carriage return tells whether one stands inside the line.
    inner_return = F.expr(r"instr(value, '\r') between 1 and length(value) - 1")
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.make_valid_utf8("value").alias("value"),
        (F.octet_length("value") + 1).cast("bigint").alias("n_bytes"),
        F.when(inner_return, F.col("value").cast("binary")).alias("line_bytes"),
    )
    kept = [field for field in raw.schema.fields if field.name != "line_bytes"]
    located = raw.mapInPandas(_split_positions(), T.StructType([*kept, T.StructField("bytes_before", T.LongType())]))

    # Totals per split come straight from the scan, so the Python pass runs once.
    splits = raw.groupBy(*_SPLIT_KEYS).agg(F.sum("n_bytes").alias("split_bytes"), F.first("file_size").alias("file_size"))
    per_file = Window.partitionBy("file_path")
    # What the file has beyond its lines with a newline each: 3 bytes for a
    # byte-order mark, one less if the last newline is missing.
    beyond = F.first("file_size").over(per_file) - F.sum("split_bytes").over(per_file)
    earlier = per_file.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        *_SPLIT_KEYS,
        (F.when(beyond.isin(2, 3), 3).otherwise(0) + F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0))).alias("split_offset"),
    )
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= _MOST_SPLITS:
        starts = F.broadcast(starts)
    return located.join(starts, _SPLIT_KEYS).select(
        "file_name", "file_path", (F.col("split_offset") + F.col("bytes_before")).cast("bigint").alias("byte_offset"), "value"
    )
