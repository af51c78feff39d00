"""Each record of landing files once, although files are sent again.

A stream reads the landed lines and appends those that are new to a table. The table is also the stream's
memory: a batch is compared with what was accepted within the last days before it, and older records
aren't read again. Each batch writes a folder of its own, which a restart replaces, so no line is
lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.cleaning import drop_header
from tradewind.sinks.text import list_files
from tradewind.streaming.reports import MAX_FILE_AGE

LINE_SCHEMA = "file_name string, byte_offset long, value string, landed_at timestamp"
BATCH = "batch="


def accepted_lines(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The lines accepted so far: file_name, byte_offset, landed_at and value; with ``before``, those of earlier batches."""
    folders = [name for name in list_files(spark, output) if name.startswith(BATCH)]
    if before is not None:
        folders = [name for name in folders if int(name.removeprefix(BATCH)) < before]
    reader = spark.read.schema(LINE_SCHEMA)
    lines = reader.parquet(*(f"{output}/{name}" for name in folders)) if folders else spark.createDataFrame([], LINE_SCHEMA)
    return lines.select("file_name", "byte_offset", "landed_at", "value")


def new_lines(lines: DataFrame, earlier: DataFrame, days: int) -> DataFrame:
    """The ``lines`` that aren't copies: no equal line was accepted at most ``days`` before it.

    Lines count in the order of landed_at, file_name and byte_offset, and only accepted ones count for later
    ones. ``earlier`` holds lines accepted before. A text's landings are gone through in order, one entry for
    each time that it landed, however many copies came then.
    """
    landed = lines.groupBy("value", "landed_at").agg(F.min(F.struct("file_name", "byte_offset")).alias("place"))
    landings = landed.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("landed_at", "place"))).alias("landings"))
    known = landings.join(earlier.groupBy("value").agg(F.max("landed_at").alias("last")), "value", "left")
    span = F.make_dt_interval(F.lit(days))
    start = F.struct(F.col("last"), F.slice("landings", 1, 0).alias("taken"))

    def take(so_far, landing):
        new = so_far["last"].isNull() | (landing["landed_at"] > so_far["last"] + span)
        return F.when(new, F.struct(landing["landed_at"].alias("last"), F.concat(so_far["taken"], F.array(landing)).alias("taken"))).otherwise(so_far)

    taken = F.aggregate("landings", start, take, lambda so_far: so_far["taken"])
    return known.select("value", F.explode(taken).alias("t")).select("t.place.file_name", "t.place.byte_offset", "t.landed_at", "value")


def start_new_records(spark: SparkSession, landing: str, output: str, checkpoint: str, days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Append the new lines of files landing in ``landing`` to the table in ``output``.

    The files are Parquet with file_name, byte_offset, value and landed_at, and land in the order of
    landed_at. Header lines and empty ones are skipped. Read the table by :func:`accepted_lines`.
    """

    def accept(batch: DataFrame, batch_id: int) -> None:
        # Timestamps of this type have a least and a greatest value in each file, by which later batches skip old files. The session is the stream's own.
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        lines = drop_header(batch).where("value <> ''").persist()
        try:
            first = lines.agg(F.min(F.unix_micros("landed_at"))).first()[0]
            earlier = accepted_lines(spark, output, before=batch_id)
            if first is not None:
                recent = earlier.where(F.col("landed_at") >= F.timestamp_micros(F.lit(first)) - F.make_dt_interval(F.lit(days)))
                new_lines(lines, recent, days).write.mode("overwrite").parquet(f"{output}/{BATCH}{batch_id}")
        finally:
            lines.unpersist()

    writer = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(landing).writeStream.foreachBatch(accept).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
