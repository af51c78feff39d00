"""Reports kept current while trade files keep landing in a folder.

Each stream reads the landing folder with Spark's file source, parses the
lines as the batch jobs do, and keeps a running aggregation in the state
store. There is no watermark: late files for old years must still change
old rows, and the state is bounded by the number of keys, not by the lines.
After each trigger the complete current result replaces the output folder.
The checkpoint records which files were read and the aggregation state, so
a restart after a stop neither loses nor double counts lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators import reports as R
from tradewind.operators.aggregates import grouped_count
from tradewind.operators.cleaning import filter_nonempty
from tradewind.plans.batch import (
    REPORT_COLUMNS,
    batch_summary,
    report_lines_from_summary,
    split_batch_summary,
    write_report_lines,
)
from tradewind.session import checkpointed
from tradewind.sources.trades import trades_from_lines

# Files older than this, relative to the newest one seen, would be skipped by
# the file source; back-filled files must never be, so the window is wide.
MAX_FILE_AGE = "36500d"

COUNT_DIMENSIONS = ("year", "category", "flow")


def trade_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``landing``: file_name and value."""
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(F.col("_metadata.file_name").alias("file_name"), "value")


def transaction_counts(trades: DataFrame) -> DataFrame:
    """Rows per year, per category and per flow: dimension, value, n."""
    pairs = trades.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in COUNT_DIMENSIONS])
        ).alias("_d")
    ).select("_d.dimension", "_d.value")
    return grouped_count(filter_nonempty(pairs, "value"), ["dimension", "value"])


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(
    result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_transaction_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running counts per year, category and flow, kept as a Parquet table at ``output``."""
    trades = trades_from_lines(trade_line_stream(spark, landing, max_files_per_trigger), list(COUNT_DIMENSIONS))
    return _start(transaction_counts(trades), _replace_table(output), checkpoint, available_now)


def start_amount_ranges(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running lowest and highest quantity per (year, country)."""
    trades = trades_from_lines(trade_line_stream(spark, landing, max_files_per_trigger), ["year", "country", "amount"])
    return _start(R.amount_range_by_year_country(trades), _replace_table(output), checkpoint, available_now)


def start_avg_values(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running count and mean trade value per (country, year)."""
    trades = trades_from_lines(trade_line_stream(spark, landing, max_files_per_trigger), ["country", "year", "price"])
    return _start(R.avg_price_by_country_year(trades), _replace_table(output), checkpoint, available_now)


def start_all_reports(
    spark: SparkSession,
    landing: str,
    output_base: str,
    checkpoint: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The eight report folders under ``output_base``, replaced after each trigger.

    The stream keeps the one-scan summary of the batch runner as its state;
    each trigger derives the eight reports from the current summary.
    """
    trades = trades_from_lines(trade_line_stream(spark, landing, max_files_per_trigger), REPORT_COLUMNS)

    def write(summary: DataFrame, epoch_id: int) -> None:
        # Saved first: each further read of a batch may run its aggregation again, state included, even if it is cached.
        keyed, categories = split_batch_summary(checkpointed(summary, cached=False))
        lines = report_lines_from_summary(keyed, categories, country, year, flow).persist()
        try:
            # A failed trigger is run again and rewrites every folder, so the
            # eight folders are written side by side.
            write_report_lines(summary.sparkSession, lines, output_base, single_files=False, all_at_once=True)
        finally:
            lines.unpersist()

    return _start(batch_summary(trades), write, checkpoint, available_now)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to read everything that has landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
