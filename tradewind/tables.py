"""Names and loading of the input tables.

The jobs read Parquet tables that live side by side in one folder:

* ``trade_text``: raw lines of delivered ``;``-separated trade files
  (file_name, byte_offset, value, landed_at).
* ``trade_rows``: a typed columnar extract of trade records.
* ``shard_summaries``: partial (count, sum, lowest, highest) summaries
  written per shard by earlier runs.
* ``report_text``: rendered report lines of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_TEXT = "trade_text"
TRADE_ROWS = "trade_rows"
SHARD_SUMMARIES = "shard_summaries"
REPORT_TEXT = "report_text"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))
