"""Stored summaries kept current batch by batch, such as that by country, year and flow.

State lives in one folder:

* ``summary/<version>-<id>``: the whole summary after each merged batch;
* ``files/<version>-<id>``: the file names merged in that batch;
* ``commits``: one row per committed batch, appended only after both
  folders above are complete.

A version counts only once its commit row exists, so a run stopped in the
middle leaves an orphan folder that nobody reads, and the rerun merges the
same files again into a new folder. Every write goes to a new folder; nothing
is deleted or overwritten. A file whose name is in a committed batch is
never merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators.aggregates import SUMMARY_KEYS, merge_summaries, trade_summary
from tradewind.session import checkpointed
from tradewind.sinks.text import path_exists
from tradewind.sources.trades import trades_from_lines

SUMMARY_COLUMNS = ["country", "year", "flow", "price", "amount"]

MOST_BROADCAST_FILES = 1_000_000


@dataclass(frozen=True)
class SummaryKind:
    """How lines are summed up, and how summaries of several batches, given as one table, become one.

    ``begin`` makes the first stored summary from the first batch's.
    """

    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    begin: Callable[[DataFrame], DataFrame] = lambda summary: summary


REPORT_SUMMARY = SummaryKind(
    summarise=lambda lines: trade_summary(trades_from_lines(lines, SUMMARY_COLUMNS)),
    merge=lambda summaries: merge_summaries(summaries, SUMMARY_KEYS),
)

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("summary_path", T.StringType()),
        T.StructField("files_path", T.StringType()),
        T.StructField("n_files", T.LongType()),
    ]
)


def _commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/commits"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_COMMIT_SCHEMA).parquet(path)


def latest_commit(spark: SparkSession, state_dir: str):
    """The newest committed batch as a Row, or None before the first one."""
    commits = _commits(spark, state_dir)
    if commits is None:
        return None
    rows = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def merged_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Names of all files merged by committed batches."""
    commits = _commits(spark, state_dir)
    if commits is None:
        return None
    paths = [r["files_path"] for r in commits.select("files_path").collect()]
    return spark.read.parquet(*paths).select("file_name") if paths else None


def current_summary(spark: SparkSession, state_dir: str) -> DataFrame | None:
    commit = latest_commit(spark, state_dir)
    return spark.read.parquet(commit["summary_path"]) if commit else None


def merge_batch(
    spark: SparkSession, lines: DataFrame, state_dir: str, files: DataFrame | None = None, kind: SummaryKind = REPORT_SUMMARY
) -> DataFrame | None:
    """Merge the lines of files not merged before into the stored summary.

    ``lines`` holds file_name and value; ``files`` names the batch's files, all of
    ``lines`` by default. Returns the summary after the merge.
    """
    state_dir = state_dir.rstrip("/")
    commit = latest_commit(spark, state_dir)
    done = merged_files(spark, state_dir)
    # Compared file by file: the ledger and the batch's file list are small
    # next to the lines, and only the batch's new files pick the lines.
    batch_files = lines.select("file_name").distinct() if files is None else files.select("file_name")
    new_files = batch_files if done is None else batch_files.join(done, "file_name", "left_anti")
    tag = f"{(commit['version'] + 1) if commit else 1:08d}-{uuid.uuid4().hex}"
    files_path = f"{state_dir}/files/{tag}"
    new_files.write.mode("errorifexists").parquet(files_path)
    recorded = spark.read.parquet(files_path)
    n_files = recorded.count()
    if n_files == 0:
        return current_summary(spark, state_dir)
    # Names up to a checked number are broadcast, so that no line is shuffled by its file.
    names = F.broadcast(recorded) if n_files <= MOST_BROADCAST_FILES else recorded
    new_lines = lines.join(names, "file_name", "left_semi")

    batch = kind.summarise(new_lines)
    previous = current_summary(spark, state_dir)
    merged = kind.begin(batch) if previous is None else kind.merge(previous.unionByName(batch))
    summary_path = f"{state_dir}/summary/{tag}"
    merged.write.mode("errorifexists").parquet(summary_path)

    version = (commit["version"] + 1) if commit else 1
    row = [(version, summary_path, files_path, n_files)]
    spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{state_dir}/commits"
    )
    return spark.read.parquet(summary_path)


def landing_cutoffs(files: DataFrame, batches: int) -> list[int]:
    """Landing times (microseconds) that split ``files`` into about ``batches`` equal groups."""
    probabilities = [i / batches for i in range(1, batches)]
    cuts = files.approxQuantile("landed", probabilities, 0.001) if probabilities else []
    return sorted({int(c) for c in cuts})


def merge_in_batches(
    spark: SparkSession, lines: DataFrame, state_dir: str, batches: int = 3, kind: SummaryKind = REPORT_SUMMARY
) -> DataFrame:
    """Merge all lines in batches of files taken in landing order; return the final summary.

    A file belongs to the batch of its first landing time, with all its lines.
    Each batch compares ``landed_at`` with timestamp literals, so the bounds
    reach the Parquet reader and it reads only the row groups whose landing
    times can fall inside it.
    """
    micros = F.unix_micros("landed_at")
    files = checkpointed(lines.groupBy("file_name").agg(F.min(micros).alias("landed"), F.max(micros).alias("last")))
    lower = None
    for cut in [*landing_cutoffs(files, batches), None]:
        batch = files
        if lower is not None:
            batch = batch.where(F.col("landed") > lower)
        if cut is not None:
            batch = batch.where(F.col("landed") <= cut)
        first, last = batch.agg(F.min("landed"), F.max("last")).first()
        if first is not None:
            landed = F.col("landed_at")
            inside = (landed >= F.timestamp_micros(F.lit(first))) & (landed <= F.timestamp_micros(F.lit(last)))
            merge_batch(spark, lines.where(inside), state_dir, batch, kind)
        lower = cut
    summary = current_summary(spark, state_dir)
    if summary is None:
        return kind.summarise(lines.limit(0))
    return summary
